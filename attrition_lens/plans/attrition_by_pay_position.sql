-- Leavers by department and salary quarter among people with the same job title.
WITH clean AS (
  SELECT * FROM staff
  WHERE Employee_ID IS NOT NULL AND Age IS NOT NULL AND Gender IS NOT NULL
    AND Department IS NOT NULL AND Job_Title IS NOT NULL AND Experience_Years IS NOT NULL
    AND Education_Level IS NOT NULL AND Location IS NOT NULL AND Salary IS NOT NULL
    AND NOT isnan(Salary) AND Attrition IS NOT NULL
), peers AS (
  SELECT Job_Title, quantile_cont(Salary, [0.25, 0.5, 0.75]) AS q FROM clean GROUP BY Job_Title
), placed AS (
  SELECT c.*, CAST(len(list_filter(p.q, lambda x: x < c.Salary)) AS INTEGER) AS pay_position
  FROM clean c JOIN peers p USING (Job_Title)
)
SELECT Department, pay_position, count(*) AS total_employees, count(*) FILTER (WHERE Attrition = 'Yes') AS employees_left,
       round_even(count(*) FILTER (WHERE Attrition = 'Yes') / CAST(count(*) AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 AS attrition_rate
FROM placed GROUP BY 1, 2
