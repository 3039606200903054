-- Delivered lines that have 32 fields, each empty or of its column's type.
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1) AS raw
    FROM flight_csv_lines
    WHERE line_no <> 1 AND line_text <> ''
), unquoted AS (
    SELECT *, [nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '') FOR x IN raw] AS f
    FROM split
    WHERE len(raw) = 32 AND array_to_string(raw, ',') = line_text
), fitting AS (
    SELECT *
    FROM unquoted
    WHERE len([x FOR x IN [f[5], f[6], f[11], f[18]] IF NOT regexp_full_match(x, '[+-]?\d+')]) = 0
      AND len([x FOR x IN [f[5], f[11], f[18]] IF x IS NOT NULL AND try_cast(x AS INT) IS NULL]) = 0
      AND (f[6] IS NULL OR try_cast(f[6] AS BIGINT) IS NOT NULL)
      AND len([x FOR x IN f[12:17] || f[19:21] || f[23:32] IF x IS NOT NULL AND try_cast(x AS DOUBLE) IS NULL]) = 0
)
SELECT line_id, file_name, arrived_at,
       f[1] AS fl_date, f[2] AS airline, f[3] AS airline_dot, f[4] AS airline_code, f[5]::INT AS dot_code,
       f[6]::BIGINT AS fl_number, f[7] AS origin, f[8] AS origin_city, f[9] AS dest, f[10] AS dest_city,
       f[11]::INT AS crs_dep_time, f[12]::DOUBLE AS dep_time, f[13]::DOUBLE AS dep_delay, f[14]::DOUBLE AS taxi_out,
       f[15]::DOUBLE AS wheels_off, f[16]::DOUBLE AS wheels_on, f[17]::DOUBLE AS taxi_in, f[18]::INT AS crs_arr_time,
       f[19]::DOUBLE AS arr_time, f[20]::DOUBLE AS arr_delay, f[21]::DOUBLE AS cancelled, f[22] AS cancellation_code,
       f[23]::DOUBLE AS diverted, f[24]::DOUBLE AS crs_elapsed_time, f[25]::DOUBLE AS elapsed_time,
       f[26]::DOUBLE AS air_time, f[27]::DOUBLE AS distance, f[28]::DOUBLE AS delay_due_carrier,
       f[29]::DOUBLE AS delay_due_weather, f[30]::DOUBLE AS delay_due_nas, f[31]::DOUBLE AS delay_due_security,
       f[32]::DOUBLE AS delay_due_late_aircraft
FROM fitting
