-- Per export file: latest delivery, deliveries, data lines, loaded and dropped lines.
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
), d AS (
  SELECT file_name, count(DISTINCT received_at) AS deliveries, max(received_at) AS received_at
  FROM staff_export_lines GROUP BY file_name
), b AS (SELECT file_name, count(*) AS data_lines FROM body GROUP BY file_name),
l AS (SELECT file_name, count(*) AS loaded_rows FROM loaded GROUP BY file_name)
SELECT d.file_name, d.received_at, CAST(d.deliveries AS BIGINT) AS deliveries,
       CAST(coalesce(b.data_lines, 0) AS BIGINT) AS data_lines,
       CAST(coalesce(l.loaded_rows, 0) AS BIGINT) AS loaded_rows,
       CAST(coalesce(b.data_lines, 0) - coalesce(l.loaded_rows, 0) AS BIGINT) AS dropped_lines,
       coalesce(h.header_ok, false) AS header_ok
FROM d LEFT JOIN headers h USING (file_name) LEFT JOIN b USING (file_name) LEFT JOIN l USING (file_name)
