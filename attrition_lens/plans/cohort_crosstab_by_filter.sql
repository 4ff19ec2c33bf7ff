-- Department by class counts within every saved filter's cohort.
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
)
SELECT filter_id, Department,
       CAST(count(*) FILTER (WHERE Attrition = 'No') AS BIGINT) AS "No",
       CAST(count(*) FILTER (WHERE Attrition = 'Yes') AS BIGINT) AS "Yes"
FROM matched GROUP BY ALL
