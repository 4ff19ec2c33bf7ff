-- Confusion counts of the experience rule.
WITH clean AS (
  SELECT * FROM staff
  WHERE Employee_ID IS NOT NULL AND Age IS NOT NULL AND Gender IS NOT NULL
    AND Department IS NOT NULL AND Job_Title IS NOT NULL AND Experience_Years IS NOT NULL
    AND Education_Level IS NOT NULL AND Location IS NOT NULL AND Salary IS NOT NULL
    AND NOT isnan(Salary) AND Attrition IS NOT NULL
), p AS (
  SELECT CASE WHEN Attrition = 'Yes' THEN 1.0 ELSE 0.0 END AS label,
         CASE WHEN Experience_Years < 6 THEN 1.0 ELSE 0.0 END AS prediction
  FROM clean
)
SELECT CAST(label AS DOUBLE) AS label, CAST(prediction AS DOUBLE) AS prediction, CAST(count(*) AS BIGINT) AS n
FROM p GROUP BY ALL
