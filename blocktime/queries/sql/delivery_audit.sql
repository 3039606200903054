-- uses: good_lines
SELECT file_name, max(arrived_at) AS arrived_at, count(*) AS line_count,
       count(*) FILTER (is_good) AS good_lines,
       count(*) FILTER (NOT is_good AND NOT is_skipped) AS bad_lines,
       count(*) FILTER (is_skipped) AS skipped_lines
FROM (
    SELECT *, line_id IN (SELECT line_id FROM good_lines) AS is_good,
           line_no = 1 OR coalesce(line_text, '') = '' AS is_skipped
    FROM flight_csv_lines
)
GROUP BY file_name
