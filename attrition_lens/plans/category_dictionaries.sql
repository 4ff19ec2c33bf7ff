-- Value-to-index dictionaries, most frequent first.
WITH clean AS (
  SELECT * FROM staff
  WHERE Employee_ID IS NOT NULL AND Age IS NOT NULL AND Gender IS NOT NULL
    AND Department IS NOT NULL AND Job_Title IS NOT NULL AND Experience_Years IS NOT NULL
    AND Education_Level IS NOT NULL AND Location IS NOT NULL AND Salary IS NOT NULL
    AND NOT isnan(Salary) AND Attrition IS NOT NULL
), pairs AS (
  SELECT 'Gender' AS column_name, Gender AS value FROM clean
  UNION ALL SELECT 'Department', Department FROM clean
  UNION ALL SELECT 'Job_Title', Job_Title FROM clean
  UNION ALL SELECT 'Location', Location FROM clean
  UNION ALL SELECT 'Education_Level', Education_Level FROM clean
  UNION ALL SELECT 'Attrition', Attrition FROM clean
), dict AS (
  SELECT column_name, value,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS DOUBLE) AS category_index
  FROM pairs GROUP BY column_name, value
)
SELECT * FROM dict
