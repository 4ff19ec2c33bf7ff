-- Headline figures per five-year band of Experience_Years, with each band's share of all leavers.
WITH clean AS (
  SELECT * FROM staff
  WHERE Employee_ID IS NOT NULL AND Age IS NOT NULL AND Gender IS NOT NULL
    AND Department IS NOT NULL AND Job_Title IS NOT NULL AND Experience_Years IS NOT NULL
    AND Education_Level IS NOT NULL AND Location IS NOT NULL AND Salary IS NOT NULL
    AND NOT isnan(Salary) AND Attrition IS NOT NULL
), bands AS (
  SELECT CAST(floor(Experience_Years / 5.0) * 5 AS INTEGER) AS band_start,
         CAST(count(*) AS BIGINT) AS total_employees,
         CAST(count(*) FILTER (WHERE Attrition = 'Yes') AS BIGINT) AS employees_left,
         avg(Salary) AS mean_salary
  FROM clean
  GROUP BY 1
)
SELECT band_start, band_start + 4 AS band_end, total_employees, employees_left,
       round_even(CAST(employees_left AS DOUBLE) / NULLIF(total_employees, 0) * 100.0 * 100.0, 0) / 100.0 AS attrition_rate,
       round_even(mean_salary * 100.0, 0) / 100.0 AS avg_salary,
       round_even(CAST(employees_left AS DOUBLE) / NULLIF(sum(employees_left) OVER (), 0) * 100.0 * 100.0, 0) / 100.0 AS leaver_share
FROM bands
