-- Salary box statistics per class.
WITH clean AS (
  SELECT * FROM staff
  WHERE Employee_ID IS NOT NULL AND Age IS NOT NULL AND Gender IS NOT NULL
    AND Department IS NOT NULL AND Job_Title IS NOT NULL AND Experience_Years IS NOT NULL
    AND Education_Level IS NOT NULL AND Location IS NOT NULL AND Salary IS NOT NULL
    AND NOT isnan(Salary) AND Attrition IS NOT NULL
), q AS (
  SELECT Attrition, count(*) AS n,
         quantile_cont(Salary, 0.25) AS q1, quantile_cont(Salary, 0.5) AS median,
         quantile_cont(Salary, 0.75) AS q3
  FROM clean GROUP BY Attrition
), f AS (
  SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q
)
SELECT q.Attrition, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
       least(min(c.Salary) FILTER (WHERE c.Salary >= q.lo_f), q.q1) AS whisker_low,
       greatest(max(c.Salary) FILTER (WHERE c.Salary <= q.hi_f), q.q3) AS whisker_high,
       CAST(count(*) FILTER (WHERE c.Salary < q.lo_f) AS BIGINT) AS n_low_outliers,
       CAST(count(*) FILTER (WHERE c.Salary > q.hi_f) AS BIGINT) AS n_high_outliers
FROM clean c JOIN f q ON c.Attrition = q.Attrition
GROUP BY q.Attrition, q.n, q.q1, q.median, q.q3
