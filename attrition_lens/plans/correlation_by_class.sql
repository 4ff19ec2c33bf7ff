-- Pearson correlation of each measure pair per class.
WITH clean AS (
  SELECT * FROM staff
  WHERE Employee_ID IS NOT NULL AND Age IS NOT NULL AND Gender IS NOT NULL
    AND Department IS NOT NULL AND Job_Title IS NOT NULL AND Experience_Years IS NOT NULL
    AND Education_Level IS NOT NULL AND Location IS NOT NULL AND Salary IS NOT NULL
    AND NOT isnan(Salary) AND Attrition IS NOT NULL
), s AS (
  SELECT Attrition, count(*) AS n,
         min(Age) AS mn_Age, max(Age) AS mx_Age,
         min(Experience_Years) AS mn_Experience_Years, max(Experience_Years) AS mx_Experience_Years,
         min(Salary) AS mn_Salary, max(Salary) AS mx_Salary,
         corr(Age, Experience_Years) AS c_Age_Experience_Years,
         corr(Age, Salary) AS c_Age_Salary,
         corr(Experience_Years, Salary) AS c_Experience_Years_Salary
  FROM clean GROUP BY Attrition
)
  SELECT Attrition, 'Age' AS column_x, 'Age' AS column_y, CAST(CASE WHEN n >= 2 AND mn_Age < mx_Age THEN 1.0 END AS DOUBLE) AS r FROM s
UNION ALL
  SELECT Attrition, 'Age' AS column_x, 'Experience_Years' AS column_y, CAST(CASE WHEN n >= 2 AND mn_Age < mx_Age AND mn_Experience_Years < mx_Experience_Years THEN greatest(-1.0, least(1.0, c_Age_Experience_Years)) END AS DOUBLE) AS r FROM s
UNION ALL
  SELECT Attrition, 'Age' AS column_x, 'Salary' AS column_y, CAST(CASE WHEN n >= 2 AND mn_Age < mx_Age AND mn_Salary < mx_Salary THEN greatest(-1.0, least(1.0, c_Age_Salary)) END AS DOUBLE) AS r FROM s
UNION ALL
  SELECT Attrition, 'Experience_Years' AS column_x, 'Age' AS column_y, CAST(CASE WHEN n >= 2 AND mn_Experience_Years < mx_Experience_Years AND mn_Age < mx_Age THEN greatest(-1.0, least(1.0, c_Age_Experience_Years)) END AS DOUBLE) AS r FROM s
UNION ALL
  SELECT Attrition, 'Experience_Years' AS column_x, 'Experience_Years' AS column_y, CAST(CASE WHEN n >= 2 AND mn_Experience_Years < mx_Experience_Years THEN 1.0 END AS DOUBLE) AS r FROM s
UNION ALL
  SELECT Attrition, 'Experience_Years' AS column_x, 'Salary' AS column_y, CAST(CASE WHEN n >= 2 AND mn_Experience_Years < mx_Experience_Years AND mn_Salary < mx_Salary THEN greatest(-1.0, least(1.0, c_Experience_Years_Salary)) END AS DOUBLE) AS r FROM s
UNION ALL
  SELECT Attrition, 'Salary' AS column_x, 'Age' AS column_y, CAST(CASE WHEN n >= 2 AND mn_Salary < mx_Salary AND mn_Age < mx_Age THEN greatest(-1.0, least(1.0, c_Age_Salary)) END AS DOUBLE) AS r FROM s
UNION ALL
  SELECT Attrition, 'Salary' AS column_x, 'Experience_Years' AS column_y, CAST(CASE WHEN n >= 2 AND mn_Salary < mx_Salary AND mn_Experience_Years < mx_Experience_Years THEN greatest(-1.0, least(1.0, c_Experience_Years_Salary)) END AS DOUBLE) AS r FROM s
UNION ALL
  SELECT Attrition, 'Salary' AS column_x, 'Salary' AS column_y, CAST(CASE WHEN n >= 2 AND mn_Salary < mx_Salary THEN 1.0 END AS DOUBLE) AS r FROM s
