-- 15-bin Age histogram of every saved filter's cohort, edges per cohort.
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
), r AS (
  SELECT f.filter_id, min(m.Age)::DOUBLE AS lo0, max(m.Age)::DOUBLE AS hi0
  FROM cohort_filters f LEFT JOIN matched m ON m.filter_id = f.filter_id GROUP BY f.filter_id
), e AS (
  SELECT filter_id,
         CASE WHEN lo0 IS NULL THEN 0.0 WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN hi0 IS NULL THEN 1.0 WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM r
), edges AS (
  SELECT filter_id, i, CASE WHEN i = 15 THEN hi ELSE i * ((hi - lo) / 15.0) + lo END AS edge
  FROM e, range(0, 16) t(i)
), binned AS (
  SELECT m.filter_id, (SELECT count(*) FROM edges x WHERE x.filter_id = m.filter_id
                        AND x.i BETWEEN 1 AND 14 AND m.Age >= x.edge) AS bin
  FROM matched m
), c AS (SELECT filter_id, bin, count(*) AS n FROM binned GROUP BY ALL)
SELECT lo_e.filter_id, CAST(lo_e.i AS INTEGER) AS bin, lo_e.edge AS lower_edge, hi_e.edge AS upper_edge,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM edges lo_e
JOIN edges hi_e ON hi_e.filter_id = lo_e.filter_id AND hi_e.i = lo_e.i + 1
LEFT JOIN c ON c.filter_id = lo_e.filter_id AND c.bin = lo_e.i
