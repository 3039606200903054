-- uses: manual_request_rejects, route_stats, airline_directory
WITH accepted AS (
    SELECT request_id, upper(trim(COLUMNS(* EXCLUDE (request_id, requested_at, response_id)), ' '))
    FROM lookup_requests
    WHERE request_id NOT IN (SELECT request_id FROM manual_request_rejects)
), forms AS (
    SELECT request_id, airline_iata AS airline_code, origin_airport AS origin_airport_code,
           dest_airport AS destination_airport_code, try_cast(flight_date AS DATE) AS flight_date,
           replace(flight_iata, airline_iata, '') AS digits, dep_delay AS delay_text,
           CASE WHEN regexp_full_match(dep_time, '\d{1,4}') THEN try_strptime(lpad(dep_time, 4, '0'), '%H%M') END AS leaves,
           CASE WHEN regexp_full_match(arr_time, '\d{1,4}') THEN try_strptime(lpad(arr_time, 4, '0'), '%H%M') END AS arrives
    FROM accepted
    WHERE lookup_mode IS DISTINCT FROM 'API'
)
SELECT request_id, coalesce(replace(d.airline_name, ' Inc.', ''), airline_code) AS airline_name, airline_code,
       CASE WHEN regexp_full_match(digits, '[0-9]{1,18}') THEN try_cast(digits AS BIGINT) ELSE 0 END AS fl_number,
       origin_airport_code, destination_airport_code, flight_date, flight_month, flight_year,
       coalesce(strftime(leaves, '%H%M')::INT, 0) AS crs_dep_time,
       coalesce(strftime(arrives, '%H%M')::INT, 0) AS crs_arr_time,
       CASE WHEN crs_dep_time > 0 AND crs_arr_time > 0 THEN (date_diff('minute', leaves, arrives) + 1440) % 1440
            ELSE coalesce(trunc(avg_elapsed_time), 0) END AS crs_elapsed_time,
       CASE WHEN regexp_full_match(delay_text, '[+-]?[0-9]+') THEN try_cast(delay_text AS DOUBLE) ELSE 0 END AS dep_delay,
       NULL::DOUBLE AS arrival_delay, coalesce(avg_distance, 0) AS distance,
       day_of_week, week_of_year, day_of_month, quarter, season,
       is_weekend, is_holiday, is_near_holiday, is_holiday_period
FROM forms
JOIN calendar_days USING (flight_date)
LEFT JOIN route_stats USING (origin_airport_code, destination_airport_code)
LEFT JOIN airline_directory d USING (airline_code)
