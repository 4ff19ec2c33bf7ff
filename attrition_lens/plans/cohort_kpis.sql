-- Headline figures of the standard dashboard cohort.
WITH clean AS (
  SELECT * FROM staff
  WHERE Employee_ID IS NOT NULL AND Age IS NOT NULL AND Gender IS NOT NULL
    AND Department IS NOT NULL AND Job_Title IS NOT NULL AND Experience_Years IS NOT NULL
    AND Education_Level IS NOT NULL AND Location IS NOT NULL AND Salary IS NOT NULL
    AND NOT isnan(Salary) AND Attrition IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS total_employees,
       CAST(count(*) FILTER (WHERE Attrition = 'Yes') AS BIGINT) AS employees_left,
       round_even(CAST(count(*) FILTER (WHERE Attrition = 'Yes') AS DOUBLE) / NULLIF(count(*), 0) * 100.0 * 100.0, 0) / 100.0 AS attrition_rate,
       round_even(avg(Salary) * 100.0, 0) / 100.0 AS avg_salary
FROM clean
WHERE Department IN ('Engineering', 'Human Resources', 'Sales') AND Gender IN ('Female')
  AND Age BETWEEN 25 AND 50 AND Salary BETWEEN 60000 AND 120000
  AND Experience_Years BETWEEN 1 AND 25
