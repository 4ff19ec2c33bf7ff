-- The fields that keep exported records from being loaded, with the reason.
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
                        lambda f: CASE WHEN f = '' OR f = '""' THEN ''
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
), required AS (
  SELECT unnest(['Employee_ID', 'Age', 'Gender', 'Department', 'Job_Title', 'Experience_Years', 'Education_Level', 'Location', 'Salary', 'Attrition']) AS column_name
), fields AS (
  SELECT b.file_name, b.line_no, r.column_name, b.fields[list_position(b.header, r.column_name)] AS v
  FROM body b CROSS JOIN required r WHERE b.header_ok
), judged AS (
  SELECT *, CASE WHEN v IS NULL THEN 'missing' WHEN v = '' THEN 'empty'
                 WHEN column_name IN ('Employee_ID', 'Age', 'Experience_Years')
                  AND (NOT regexp_full_match(v, '[+-]?[0-9]+') OR TRY_CAST(v AS BIGINT) IS NULL
                       OR (column_name <> 'Employee_ID' AND TRY_CAST(v AS INTEGER) IS NULL)) THEN 'not a number'
                 WHEN column_name = 'Salary'
                  AND NOT regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'not a number'
            END AS reason
  FROM fields
)
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, column_name, v AS raw_value, reason FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT l.file_name, 1, r.column_name, NULL, 'header'
FROM latest l CROSS JOIN required r LEFT JOIN headers h ON h.file_name = l.file_name
WHERE h.file_name IS NULL OR NOT list_contains(h.header, r.column_name)
