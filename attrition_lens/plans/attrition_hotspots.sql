-- Leavers against expectation for every pair of values of every two features.
WITH clean AS (
  SELECT * FROM staff
  WHERE Employee_ID IS NOT NULL AND Age IS NOT NULL AND Gender IS NOT NULL
    AND Department IS NOT NULL AND Job_Title IS NOT NULL AND Experience_Years IS NOT NULL
    AND Education_Level IS NOT NULL AND Location IS NOT NULL AND Salary IS NOT NULL
    AND NOT isnan(Salary) AND Attrition IS NOT NULL
), pairs AS (
  SELECT 'Gender' AS feature_x, Gender AS value_x, 'Department' AS feature_y, Department AS value_y, Attrition FROM clean
  UNION ALL SELECT 'Gender' AS feature_x, Gender AS value_x, 'Job_Title' AS feature_y, Job_Title AS value_y, Attrition FROM clean
  UNION ALL SELECT 'Gender' AS feature_x, Gender AS value_x, 'Location' AS feature_y, Location AS value_y, Attrition FROM clean
  UNION ALL SELECT 'Gender' AS feature_x, Gender AS value_x, 'Education_Level' AS feature_y, Education_Level AS value_y, Attrition FROM clean
  UNION ALL SELECT 'Department' AS feature_x, Department AS value_x, 'Job_Title' AS feature_y, Job_Title AS value_y, Attrition FROM clean
  UNION ALL SELECT 'Department' AS feature_x, Department AS value_x, 'Location' AS feature_y, Location AS value_y, Attrition FROM clean
  UNION ALL SELECT 'Department' AS feature_x, Department AS value_x, 'Education_Level' AS feature_y, Education_Level AS value_y, Attrition FROM clean
  UNION ALL SELECT 'Job_Title' AS feature_x, Job_Title AS value_x, 'Location' AS feature_y, Location AS value_y, Attrition FROM clean
  UNION ALL SELECT 'Job_Title' AS feature_x, Job_Title AS value_x, 'Education_Level' AS feature_y, Education_Level AS value_y, Attrition FROM clean
  UNION ALL SELECT 'Location' AS feature_x, Location AS value_x, 'Education_Level' AS feature_y, Education_Level AS value_y, Attrition FROM clean
), totals AS (
  SELECT CAST(count(*) AS DOUBLE) AS n, CAST(count(*) FILTER (WHERE Attrition = 'Yes') AS DOUBLE) AS l FROM clean
), groups AS (
  SELECT feature_x, value_x, feature_y, value_y, count(*) AS total_employees,
         count(*) FILTER (WHERE Attrition = 'Yes') AS employees_left
  FROM pairs GROUP BY ALL
)
SELECT g.*, total_employees * l / n AS expected_left,
       (n * employees_left - l * total_employees) / nullif(sqrt(total_employees * l * (n - l)), 0) AS z_score
FROM groups g, totals
