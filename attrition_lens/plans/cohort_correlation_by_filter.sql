-- Measure correlation matrix within every saved filter's cohort.
WITH clean AS (
  SELECT * FROM staff
  WHERE Employee_ID IS NOT NULL AND Age IS NOT NULL AND Gender IS NOT NULL
    AND Department IS NOT NULL AND Job_Title IS NOT NULL AND Experience_Years IS NOT NULL
    AND Education_Level IS NOT NULL AND Location IS NOT NULL AND Salary IS NOT NULL
    AND NOT isnan(Salary) AND Attrition IS NOT NULL
), matched AS (
  SELECT f.filter_id, c.*
  FROM cohort_filters f
  JOIN clean c
    ON (f.departments IS NULL OR list_contains(f.departments, c.Department))
   AND (f.genders IS NULL OR list_contains(f.genders, c.Gender))
   AND (f.age_min IS NULL OR c.Age >= f.age_min) AND (f.age_max IS NULL OR c.Age <= f.age_max)
   AND (f.salary_min IS NULL OR c.Salary >= f.salary_min) AND (f.salary_max IS NULL OR c.Salary <= f.salary_max)
   AND (f.experience_min IS NULL OR c.Experience_Years >= f.experience_min)
   AND (f.experience_max IS NULL OR c.Experience_Years <= f.experience_max)
), s AS (
  SELECT f.filter_id, count(m.filter_id) AS n,
         min(m.Age) AS mn_Age, max(m.Age) AS mx_Age,
         min(m.Experience_Years) AS mn_Experience_Years, max(m.Experience_Years) AS mx_Experience_Years,
         min(m.Salary) AS mn_Salary, max(m.Salary) AS mx_Salary,
         corr(m.Age, m.Experience_Years) AS c_Age_Experience_Years,
         corr(m.Age, m.Salary) AS c_Age_Salary,
         corr(m.Experience_Years, m.Salary) AS c_Experience_Years_Salary
  FROM cohort_filters f LEFT JOIN matched m ON m.filter_id = f.filter_id GROUP BY f.filter_id
)
  SELECT filter_id, 'Age' AS column_x, 'Age' AS column_y, CAST(CASE WHEN n >= 2 AND mn_Age < mx_Age THEN 1.0 END AS DOUBLE) AS r FROM s
UNION ALL
  SELECT filter_id, 'Age' AS column_x, 'Experience_Years' AS column_y, CAST(CASE WHEN n >= 2 AND mn_Age < mx_Age AND mn_Experience_Years < mx_Experience_Years THEN greatest(-1.0, least(1.0, c_Age_Experience_Years)) END AS DOUBLE) AS r FROM s
UNION ALL
  SELECT filter_id, 'Age' AS column_x, 'Salary' AS column_y, CAST(CASE WHEN n >= 2 AND mn_Age < mx_Age AND mn_Salary < mx_Salary THEN greatest(-1.0, least(1.0, c_Age_Salary)) END AS DOUBLE) AS r FROM s
UNION ALL
  SELECT filter_id, 'Experience_Years' AS column_x, 'Age' AS column_y, CAST(CASE WHEN n >= 2 AND mn_Experience_Years < mx_Experience_Years AND mn_Age < mx_Age THEN greatest(-1.0, least(1.0, c_Age_Experience_Years)) END AS DOUBLE) AS r FROM s
UNION ALL
  SELECT filter_id, 'Experience_Years' AS column_x, 'Experience_Years' AS column_y, CAST(CASE WHEN n >= 2 AND mn_Experience_Years < mx_Experience_Years THEN 1.0 END AS DOUBLE) AS r FROM s
UNION ALL
  SELECT filter_id, 'Experience_Years' AS column_x, 'Salary' AS column_y, CAST(CASE WHEN n >= 2 AND mn_Experience_Years < mx_Experience_Years AND mn_Salary < mx_Salary THEN greatest(-1.0, least(1.0, c_Experience_Years_Salary)) END AS DOUBLE) AS r FROM s
UNION ALL
  SELECT filter_id, 'Salary' AS column_x, 'Age' AS column_y, CAST(CASE WHEN n >= 2 AND mn_Salary < mx_Salary AND mn_Age < mx_Age THEN greatest(-1.0, least(1.0, c_Age_Salary)) END AS DOUBLE) AS r FROM s
UNION ALL
  SELECT filter_id, 'Salary' AS column_x, 'Experience_Years' AS column_y, CAST(CASE WHEN n >= 2 AND mn_Salary < mx_Salary AND mn_Experience_Years < mx_Experience_Years THEN greatest(-1.0, least(1.0, c_Experience_Years_Salary)) END AS DOUBLE) AS r FROM s
UNION ALL
  SELECT filter_id, 'Salary' AS column_x, 'Salary' AS column_y, CAST(CASE WHEN n >= 2 AND mn_Salary < mx_Salary THEN 1.0 END AS DOUBLE) AS r FROM s
