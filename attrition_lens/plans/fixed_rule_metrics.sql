-- Accuracy, weighted precision and recall of the experience rule.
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
), cls AS (
  SELECT c, sum(n_c) AS n_c, sum(p_c) AS p_c, sum(tp_c) AS tp_c FROM (
    SELECT label AS c, 1 AS n_c, 0 AS p_c, CASE WHEN label = prediction THEN 1 ELSE 0 END AS tp_c FROM p
    UNION ALL
    SELECT prediction AS c, 0, 1, 0 FROM p
  ) GROUP BY c
), tot AS (SELECT sum(n_c) AS total FROM cls)
SELECT CAST(coalesce(total, 0) AS BIGINT) AS n_rows,
       CAST(sum(tp_c) AS DOUBLE) / total AS accuracy,
       sum(CAST(n_c AS DOUBLE) / total * CASE WHEN p_c > 0 THEN CAST(tp_c AS DOUBLE) / p_c ELSE 0 END) AS weighted_precision,
       sum(CAST(n_c AS DOUBLE) / total * CASE WHEN n_c > 0 THEN CAST(tp_c AS DOUBLE) / n_c ELSE 0 END) AS weighted_recall
FROM cls, tot GROUP BY total
