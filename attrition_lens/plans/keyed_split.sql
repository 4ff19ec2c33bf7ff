-- Keyed 70/30 split by a seeded MD5 of the employee number.
WITH clean AS (
  SELECT * FROM staff
  WHERE Employee_ID IS NOT NULL AND Age IS NOT NULL AND Gender IS NOT NULL
    AND Department IS NOT NULL AND Job_Title IS NOT NULL AND Experience_Years IS NOT NULL
    AND Education_Level IS NOT NULL AND Location IS NOT NULL AND Salary IS NOT NULL
    AND NOT isnan(Salary) AND Attrition IS NOT NULL
)
SELECT DISTINCT Employee_ID,
       CASE WHEN CAST('0x' || substr(md5('42:' || CAST(Employee_ID AS VARCHAR)), 1, 8) AS BIGINT) % 10000 < 7000
            THEN 'train' ELSE 'test' END AS split
FROM clean
