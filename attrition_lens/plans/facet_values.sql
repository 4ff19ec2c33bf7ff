-- Sorted distinct Department and Gender values.
WITH clean AS (
  SELECT * FROM staff
  WHERE Employee_ID IS NOT NULL AND Age IS NOT NULL AND Gender IS NOT NULL
    AND Department IS NOT NULL AND Job_Title IS NOT NULL AND Experience_Years IS NOT NULL
    AND Education_Level IS NOT NULL AND Location IS NOT NULL AND Salary IS NOT NULL
    AND NOT isnan(Salary) AND Attrition IS NOT NULL
), v AS (
  SELECT DISTINCT 'Department' AS column_name, Department AS value FROM clean
  UNION ALL
  SELECT DISTINCT 'Gender' AS column_name, Gender AS value FROM clean
)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) AS INTEGER) AS position
FROM v
