-- Headline figures and tile texts for the dashboard's default filter state.
WITH clean AS (
  SELECT * FROM staff
  WHERE Employee_ID IS NOT NULL AND Age IS NOT NULL AND Gender IS NOT NULL
    AND Department IS NOT NULL AND Job_Title IS NOT NULL AND Experience_Years IS NOT NULL
    AND Education_Level IS NOT NULL AND Location IS NOT NULL AND Salary IS NOT NULL
    AND NOT isnan(Salary) AND Attrition IS NOT NULL
), b AS (
  SELECT CAST(trunc(min(Age)) AS BIGINT) AS a0, CAST(trunc(max(Age)) AS BIGINT) AS a1,
         CAST(trunc(min(Salary)) AS BIGINT) AS s0, CAST(trunc(max(Salary)) AS BIGINT) AS s1,
         CAST(trunc(min(Experience_Years)) AS BIGINT) AS e0, CAST(trunc(max(Experience_Years)) AS BIGINT) AS e1
  FROM clean
), k AS (
  SELECT CAST(count(*) AS BIGINT) AS total_employees,
         CAST(count(*) FILTER (WHERE Attrition = 'Yes') AS BIGINT) AS employees_left,
         round_even(CAST(count(*) FILTER (WHERE Attrition = 'Yes') AS DOUBLE) / NULLIF(count(*), 0) * 100.0 * 100.0, 0) / 100.0 AS attrition_rate,
         round_even(avg(Salary) * 100.0, 0) / 100.0 AS avg_salary
  FROM clean, b
  WHERE Age BETWEEN a0 AND a1 AND Salary BETWEEN s0 AND s1 AND Experience_Years BETWEEN e0 AND e1
)
SELECT *, CAST(attrition_rate AS VARCHAR) || '%' AS rate_label,
       '$' || CAST(avg_salary AS VARCHAR) AS salary_label
FROM k
