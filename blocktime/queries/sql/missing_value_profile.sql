-- uses: silver_build
WITH bronze AS (
    SELECT CASE WHEN COLUMNS(*) IS NULL THEN 'null'
                WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan' THEN 'nan' ELSE '' END
    FROM flight_records
), silver AS (
    SELECT CASE WHEN COLUMNS(*) IS NULL THEN 'null'
                WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan' THEN 'nan' ELSE '' END
    FROM silver_build
), cells AS (
    SELECT 'bronze' AS layer, * FROM (UNPIVOT bronze ON COLUMNS(*) INTO NAME column_name VALUE kind)
    UNION ALL
    SELECT 'silver', * FROM (UNPIVOT silver ON COLUMNS(*) INTO NAME column_name VALUE kind)
)
SELECT layer, column_name, count(*) AS row_count,
       count(*) FILTER (kind = 'null') AS null_count, count(*) FILTER (kind = 'nan') AS nan_count,
       100 * (null_count + nan_count) / row_count AS missing_pct
FROM cells
GROUP BY layer, column_name
