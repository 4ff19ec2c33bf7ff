-- Types a header-and-inference CSV read gives each export column.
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
), pairs AS (
  SELECT u.column_name, u.value FROM raw
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (Employee_ID, Age, Gender, Department, Job_Title,
                                  Experience_Years, Education_Level, Location, Salary, Attrition)) u
), votes AS (
  SELECT column_name, count(*) AS n_values,
         count(*) FILTER (WHERE NOT (regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL)) AS not_int,
         count(*) FILTER (WHERE NOT (regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL)) AS not_long,
         count(*) FILTER (WHERE NOT (regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR value = 'NaN')) AS not_double
  FROM pairs WHERE value IS NOT NULL AND value <> '' GROUP BY column_name
), header_cols AS (
  SELECT CAST(i AS INTEGER) AS position, header[i] AS column_name
  FROM (SELECT header FROM headers ORDER BY file_name LIMIT 1), range(1, 11) t(i)
), inferred AS (
  SELECT h.position, h.column_name,
         CASE WHEN coalesce(v.n_values, 0) = 0 THEN 'string' WHEN v.not_int = 0 THEN 'int'
              WHEN v.not_long = 0 THEN 'bigint' WHEN v.not_double = 0 THEN 'double' ELSE 'string' END AS data_type
  FROM header_cols h LEFT JOIN votes v USING (column_name)
)
SELECT position, column_name, data_type FROM inferred
