-- One spelling per text value, and each distinct record once.
WITH trimmed AS (
  SELECT * REPLACE (nfc_normalize(trim(Gender)) AS Gender,
                    nfc_normalize(trim(Department)) AS Department,
                    nfc_normalize(trim(Job_Title)) AS Job_Title,
                    nfc_normalize(trim(Education_Level)) AS Education_Level,
                    nfc_normalize(trim(Location)) AS Location,
                    nfc_normalize(trim(Attrition)) AS Attrition)
  FROM staff
), spelled AS (
  SELECT * REPLACE ((SELECT s.Gender FROM (SELECT Gender, count(*) AS n FROM trimmed GROUP BY 1) s WHERE lower(s.Gender) = lower(t.Gender)
                     ORDER BY s.n DESC, s.Gender LIMIT 1) AS Gender,
                    (SELECT s.Department FROM (SELECT Department, count(*) AS n FROM trimmed GROUP BY 1) s WHERE lower(s.Department) = lower(t.Department)
                     ORDER BY s.n DESC, s.Department LIMIT 1) AS Department,
                    (SELECT s.Job_Title FROM (SELECT Job_Title, count(*) AS n FROM trimmed GROUP BY 1) s WHERE lower(s.Job_Title) = lower(t.Job_Title)
                     ORDER BY s.n DESC, s.Job_Title LIMIT 1) AS Job_Title,
                    (SELECT s.Education_Level FROM (SELECT Education_Level, count(*) AS n FROM trimmed GROUP BY 1) s WHERE lower(s.Education_Level) = lower(t.Education_Level)
                     ORDER BY s.n DESC, s.Education_Level LIMIT 1) AS Education_Level,
                    (SELECT s.Location FROM (SELECT Location, count(*) AS n FROM trimmed GROUP BY 1) s WHERE lower(s.Location) = lower(t.Location)
                     ORDER BY s.n DESC, s.Location LIMIT 1) AS Location,
                    (SELECT s.Attrition FROM (SELECT Attrition, count(*) AS n FROM trimmed GROUP BY 1) s WHERE lower(s.Attrition) = lower(t.Attrition)
                     ORDER BY s.n DESC, s.Attrition LIMIT 1) AS Attrition)
  FROM trimmed t
), counted AS (
  SELECT *, count(*) AS copies FROM spelled GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY Employee_ID) AS versions FROM counted
