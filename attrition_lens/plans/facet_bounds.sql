-- Exact and truncated bounds of the three slider columns.
WITH clean AS (
  SELECT * FROM staff
  WHERE Employee_ID IS NOT NULL AND Age IS NOT NULL AND Gender IS NOT NULL
    AND Department IS NOT NULL AND Job_Title IS NOT NULL AND Experience_Years IS NOT NULL
    AND Education_Level IS NOT NULL AND Location IS NOT NULL AND Salary IS NOT NULL
    AND NOT isnan(Salary) AND Attrition IS NOT NULL
), b AS (
  SELECT 'Age' AS column_name, CAST(min(Age) AS DOUBLE) AS min_value, CAST(max(Age) AS DOUBLE) AS max_value FROM clean
  UNION ALL
  SELECT 'Salary', min(Salary), max(Salary) FROM clean
  UNION ALL
  SELECT 'Experience_Years', CAST(min(Experience_Years) AS DOUBLE), CAST(max(Experience_Years) AS DOUBLE) FROM clean
)
SELECT column_name, min_value, max_value,
       CAST(trunc(min_value) AS BIGINT) AS min_int, CAST(trunc(max_value) AS BIGINT) AS max_int
FROM b
