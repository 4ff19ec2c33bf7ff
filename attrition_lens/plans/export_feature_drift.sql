-- Distance of each month's exported records from the staff table, feature by feature.
WITH latest AS (
  SELECT file_name, max(received_at) AS received_at FROM staff_export_lines GROUP BY file_name
), kept AS (
  SELECT DISTINCT l.file_name, l.line_no, l.line, l.received_at
  FROM staff_export_lines l JOIN latest USING (file_name, received_at)
), cleaned AS (
  SELECT file_name, line_no, received_at,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(line, '\r$', '') END AS text
  FROM kept
), split AS (
  SELECT file_name, line_no, received_at, text,
         list_transform(regexp_extract_all(text || ',', '("[^"]*"|[^,"]*),', 1),
                        lambda f: CASE WHEN f = '' OR f = '""' THEN NULL
                                  WHEN f LIKE '"%"' THEN f[2:-2] ELSE f END) AS fields
  FROM cleaned
), headers AS (
  SELECT file_name, fields AS header,
         list_has_all(fields, ['Employee_ID', 'Age', 'Gender', 'Department', 'Job_Title', 'Experience_Years',
                               'Education_Level', 'Location', 'Salary', 'Attrition']) AS header_ok
  FROM split WHERE line_no = 1
), body AS (
  SELECT s.file_name, s.line_no, s.fields, h.header, h.header_ok
  FROM split s JOIN headers h USING (file_name)
  WHERE s.line_no > 1 AND trim(s.text) <> ''
), raw AS (
  SELECT file_name, line_no, header_ok,
         fields[list_position(header, 'Employee_ID')] AS Employee_ID, fields[list_position(header, 'Age')] AS Age,
         fields[list_position(header, 'Gender')] AS Gender, fields[list_position(header, 'Department')] AS Department,
         fields[list_position(header, 'Job_Title')] AS Job_Title,
         fields[list_position(header, 'Experience_Years')] AS Experience_Years,
         fields[list_position(header, 'Education_Level')] AS Education_Level,
         fields[list_position(header, 'Location')] AS Location, fields[list_position(header, 'Salary')] AS Salary,
         fields[list_position(header, 'Attrition')] AS Attrition
  FROM body
), typed AS (
  SELECT file_name, line_no,
         CASE WHEN regexp_full_match(Employee_ID, '[+-]?[0-9]+') THEN TRY_CAST(Employee_ID AS BIGINT) END AS Employee_ID,
         CASE WHEN regexp_full_match(Age, '[+-]?[0-9]+') THEN TRY_CAST(Age AS INTEGER) END AS Age,
         Gender, Department, Job_Title,
         CASE WHEN regexp_full_match(Experience_Years, '[+-]?[0-9]+') THEN TRY_CAST(Experience_Years AS INTEGER) END AS Experience_Years,
         Education_Level, Location,
         CASE WHEN regexp_full_match(Salary, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Salary AS DOUBLE) END AS Salary,
         Attrition
  FROM raw WHERE header_ok
), loaded AS (
  SELECT * FROM typed
  WHERE Employee_ID IS NOT NULL AND Age IS NOT NULL AND Gender IS NOT NULL AND Department IS NOT NULL
    AND Job_Title IS NOT NULL AND Experience_Years IS NOT NULL AND Education_Level IS NOT NULL
    AND Location IS NOT NULL AND Salary IS NOT NULL AND NOT isnan(Salary) AND Attrition IS NOT NULL
), clean AS (
  SELECT * FROM staff
  WHERE Employee_ID IS NOT NULL AND Age IS NOT NULL AND Gender IS NOT NULL
    AND Department IS NOT NULL AND Job_Title IS NOT NULL AND Experience_Years IS NOT NULL
    AND Education_Level IS NOT NULL AND Location IS NOT NULL AND Salary IS NOT NULL
    AND NOT isnan(Salary) AND Attrition IS NOT NULL
), dated AS (
  SELECT CAST(date_trunc('month', try_strptime(nullif(regexp_extract(file_name, '^hr_export_([0-9]{8})_', 1), ''), '%Y%m%d')) AS DATE) AS month, * FROM loaded
), months AS (
  SELECT month, count(*) AS new_records FROM dated GROUP BY month
), known_numbers AS (
  UNPIVOT (SELECT CAST(Age AS DOUBLE) AS Age, CAST(Experience_Years AS DOUBLE) AS Experience_Years, Salary FROM clean)
  ON Age, Experience_Years, Salary INTO NAME feature VALUE v
), new_numbers AS (
  UNPIVOT (SELECT month, CAST(Age AS DOUBLE) AS Age, CAST(Experience_Years AS DOUBLE) AS Experience_Years, Salary FROM dated)
  ON Age, Experience_Years, Salary INTO NAME feature VALUE v
), points AS (
  SELECT DISTINCT feature, v FROM (SELECT feature, v FROM known_numbers UNION ALL SELECT feature, v FROM new_numbers)
), counts AS (
  SELECT m.month, p.feature, p.v,
         coalesce((SELECT count(*) FROM known_numbers k WHERE k.feature = p.feature AND k.v = p.v), 0) AS k,
         coalesce((SELECT count(*) FROM new_numbers n WHERE n.feature = p.feature AND n.v = p.v AND n.month IS NOT DISTINCT FROM m.month), 0) AS n
  FROM points p CROSS JOIN months m
), running AS (
  SELECT month, feature, sum(k) OVER w AS k, sum(n) OVER w AS n FROM counts
  WINDOW w AS (PARTITION BY month, feature ORDER BY v)
), known_texts AS (
  SELECT feature, v, count(*) AS n FROM (UNPIVOT (SELECT Gender, Department, Job_Title, Location, Education_Level, Attrition FROM clean) ON Gender, Department, Job_Title, Location, Education_Level, Attrition INTO NAME feature VALUE v) GROUP BY ALL
), new_texts AS (
  SELECT month, feature, v, count(*) AS n FROM (UNPIVOT (SELECT month, Gender, Department, Job_Title, Location, Education_Level, Attrition FROM dated) ON Gender, Department, Job_Title, Location, Education_Level, Attrition INTO NAME feature VALUE v) GROUP BY ALL
), values_by_month AS (
  SELECT m.month, m.new_records, a.feature, a.v, coalesce(k.n, 0) AS k, coalesce(n.n, 0) AS n
  FROM months m CROSS JOIN (SELECT feature, v FROM known_texts UNION SELECT feature, v FROM new_texts) a
  LEFT JOIN known_texts k ON k.feature = a.feature AND k.v = a.v
  LEFT JOIN new_texts n ON n.feature = a.feature AND n.v = a.v AND n.month IS NOT DISTINCT FROM m.month
)
SELECT r.month, r.feature, m.new_records,
       max(abs(r.n / m.new_records - r.k / (SELECT count(*) FROM clean))) AS drift, CAST(NULL AS BIGINT) AS unseen_records
FROM running r JOIN months m ON m.month IS NOT DISTINCT FROM r.month GROUP BY ALL
UNION ALL
SELECT month, feature, new_records, sum(abs(n / new_records - k / (SELECT count(*) FROM clean))) / 2,
       CAST(sum(CASE WHEN k = 0 THEN n ELSE 0 END) AS BIGINT)
FROM values_by_month GROUP BY month, feature, new_records
