-- Salary box statistics by class within every saved filter's cohort.
WITH clean AS (
  SELECT * FROM staff
  WHERE Employee_ID IS NOT NULL AND Age IS NOT NULL AND Gender IS NOT NULL
    AND Department IS NOT NULL AND Job_Title IS NOT NULL AND Experience_Years IS NOT NULL
    AND Education_Level IS NOT NULL AND Location IS NOT NULL AND Salary IS NOT NULL
    AND NOT isnan(Salary) AND Attrition IS NOT NULL
), matched AS (
  SELECT f.filter_id, c.*
  FROM cohort_filters f
  JOIN clean c
    ON (f.departments IS NULL OR list_contains(f.departments, c.Department))
   AND (f.genders IS NULL OR list_contains(f.genders, c.Gender))
   AND (f.age_min IS NULL OR c.Age >= f.age_min) AND (f.age_max IS NULL OR c.Age <= f.age_max)
   AND (f.salary_min IS NULL OR c.Salary >= f.salary_min) AND (f.salary_max IS NULL OR c.Salary <= f.salary_max)
   AND (f.experience_min IS NULL OR c.Experience_Years >= f.experience_min)
   AND (f.experience_max IS NULL OR c.Experience_Years <= f.experience_max)
), q AS (
  SELECT filter_id, Attrition, count(*) AS n,
         quantile_cont(Salary, 0.25) AS q1, quantile_cont(Salary, 0.5) AS median,
         quantile_cont(Salary, 0.75) AS q3
  FROM matched GROUP BY ALL
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)
SELECT q.filter_id, q.Attrition, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
       least(min(m.Salary) FILTER (WHERE m.Salary >= q.lo_f), q.q1) AS whisker_low,
       greatest(max(m.Salary) FILTER (WHERE m.Salary <= q.hi_f), q.q3) AS whisker_high,
       CAST(count(*) FILTER (WHERE m.Salary < q.lo_f) AS BIGINT) AS n_low_outliers,
       CAST(count(*) FILTER (WHERE m.Salary > q.hi_f) AS BIGINT) AS n_high_outliers
FROM matched m JOIN f q ON m.filter_id = q.filter_id AND m.Attrition = q.Attrition
GROUP BY q.filter_id, q.Attrition, q.n, q.q1, q.median, q.q3
