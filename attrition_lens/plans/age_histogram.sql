-- 15-bin Age histogram over the data's own range.
WITH clean AS (
  SELECT * FROM staff
  WHERE Employee_ID IS NOT NULL AND Age IS NOT NULL AND Gender IS NOT NULL
    AND Department IS NOT NULL AND Job_Title IS NOT NULL AND Experience_Years IS NOT NULL
    AND Education_Level IS NOT NULL AND Location IS NOT NULL AND Salary IS NOT NULL
    AND NOT isnan(Salary) AND Attrition IS NOT NULL
), r AS (
  SELECT min(Age)::DOUBLE AS lo0, max(Age)::DOUBLE AS hi0 FROM clean
), e AS (
  SELECT CASE WHEN lo0 IS NULL THEN 0.0 WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN hi0 IS NULL THEN 1.0 WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM r
), edges AS (
  SELECT i, CASE WHEN i = 15 THEN hi ELSE i * ((hi - lo) / 15.0) + lo END AS edge
  FROM e, range(0, 16) t(i)
), binned AS (
  SELECT (SELECT count(*) FROM edges WHERE i BETWEEN 1 AND 14 AND clean.Age >= edge) AS bin
  FROM clean
), c AS (
  SELECT bin, count(*) AS n FROM binned GROUP BY ALL
)
SELECT CAST(lo_e.i AS INTEGER) AS bin, lo_e.edge AS lower_edge, hi_e.edge AS upper_edge,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (SELECT 1 AS one) g
CROSS JOIN edges lo_e
JOIN edges hi_e ON hi_e.i = lo_e.i + 1
LEFT JOIN c ON c.bin = lo_e.i
