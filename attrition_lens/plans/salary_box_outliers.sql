-- Rows beyond their class's box-plot fences.
WITH clean AS (
  SELECT * FROM staff
  WHERE Employee_ID IS NOT NULL AND Age IS NOT NULL AND Gender IS NOT NULL
    AND Department IS NOT NULL AND Job_Title IS NOT NULL AND Experience_Years IS NOT NULL
    AND Education_Level IS NOT NULL AND Location IS NOT NULL AND Salary IS NOT NULL
    AND NOT isnan(Salary) AND Attrition IS NOT NULL
), q AS (
  SELECT Attrition, quantile_cont(Salary, 0.25) AS q1, quantile_cont(Salary, 0.75) AS q3
  FROM clean GROUP BY Attrition
)
SELECT c.Employee_ID, c.Attrition, c.Salary,
       CASE WHEN c.Salary < q.q1 - 1.5 * (q.q3 - q.q1) THEN 'low' ELSE 'high' END AS side
FROM clean c JOIN q ON c.Attrition = q.Attrition
WHERE c.Salary < q.q1 - 1.5 * (q.q3 - q.q1) OR c.Salary > q.q3 + 1.5 * (q.q3 - q.q1)
