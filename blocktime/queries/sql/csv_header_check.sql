WITH expected AS (
    SELECT list(column_name) AS wanted FROM (DESCRIBE flight_records)
), headers AS (
    SELECT line_id, file_name, wanted,
           list_distinct([trim(x, ' ') FOR x IN string_split(lower(coalesce(line_text, '')), ',') IF trim(x, ' ') <> '']) AS found
    FROM flight_csv_lines, expected
    WHERE line_no = 1
)
SELECT line_id, file_name, len(found)::INT AS column_count,
       coalesce(array_to_string(list_sort([x FOR x IN wanted IF NOT list_contains(found, x)]), ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort([x FOR x IN found IF NOT list_contains(wanted, x)]), ','), '') AS extra_columns,
       missing_columns = '' AS passed
FROM headers
