-- uses: silver_build, good_lines
WITH cleaned AS (
    SELECT airline AS airline_name, upper(trim(airline_code, ' ')) AS airline_code, fl_number,
           upper(trim(origin, ' ')) AS origin_airport_code, upper(trim(dest, ' ')) AS destination_airport_code,
           crs_dep_time, crs_arr_time, crs_elapsed_time, dep_delay, arr_delay AS arrival_delay, distance,
           calendar_days.*, line_id, arrived_at
    FROM good_lines JOIN calendar_days ON fl_date = flight_date::VARCHAR
    WHERE flight_year <> 2020
), winners AS (
    SELECT * EXCLUDE (arrived_at)
    FROM cleaned
    QUALIFY row_number() OVER (
        PARTITION BY airline_code, fl_number, flight_date, origin_airport_code ORDER BY arrived_at DESC, line_id DESC
    ) = 1
)
SELECT s.*, NULL::BIGINT AS line_id
FROM silver_build s
ANTI JOIN winners w
  ON s.flight_date = w.flight_date
 AND s.airline_code IS NOT DISTINCT FROM w.airline_code
 AND s.fl_number IS NOT DISTINCT FROM w.fl_number
 AND s.origin_airport_code IS NOT DISTINCT FROM w.origin_airport_code
UNION ALL BY NAME
SELECT * FROM winners
