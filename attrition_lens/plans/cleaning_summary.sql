-- Rows kept and dropped by cleaning.
WITH flagged AS (
  SELECT Salary,
         (Employee_ID IS NOT NULL AND Age IS NOT NULL AND Gender IS NOT NULL
          AND Department IS NOT NULL AND Job_Title IS NOT NULL AND Experience_Years IS NOT NULL
          AND Education_Level IS NOT NULL AND Location IS NOT NULL AND Salary IS NOT NULL
          AND NOT isnan(Salary) AND Attrition IS NOT NULL) AS complete
  FROM staff
)
SELECT CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) FILTER (WHERE complete) AS BIGINT) AS cleaned_rows,
       CAST(count(*) FILTER (WHERE NOT complete) AS BIGINT) AS dropped_rows,
       CAST(count(*) FILTER (WHERE Salary IS NULL OR isnan(Salary)) AS BIGINT) AS null_salary_rows
FROM flagged
