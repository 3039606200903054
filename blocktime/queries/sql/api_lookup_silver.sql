-- uses: api_schedule_utc, route_stats, airline_directory
WITH flights AS (
    SELECT response_id, item_no, departure_delay, arrival_delay,
           nullif(trim(airline_name, ' '), '') AS given_name,
           coalesce(upper(nullif(trim(airline_iata, ' '), '')), 'UNKNOWN') AS airline_code,
           coalesce(upper(nullif(trim(departure_iata, ' '), '')), 'UNKNOWN') AS origin_airport_code,
           coalesce(upper(nullif(trim(arrival_iata, ' '), '')), 'UNKNOWN') AS destination_airport_code,
           coalesce(nullif(trim(flight_number, ' '), ''), regexp_extract(flight_iata, '[0-9]+')) AS digits,
           coalesce(nullif(trim(flight_date, ' '), ''), left(trim(departure_scheduled, ' '), 10)) AS date_text
    FROM api_flatten
)
SELECT response_id, item_no, coalesce(given_name, d.airline_name, airline_code) AS airline_name, airline_code,
       CASE WHEN regexp_full_match(digits, '[0-9]{1,18}') THEN try_cast(digits AS BIGINT) ELSE 0 END AS fl_number,
       origin_airport_code, destination_airport_code, flight_date, flight_month, flight_year,
       coalesce(u.crs_dep_time, 0) AS crs_dep_time, coalesce(u.crs_arr_time, 0) AS crs_arr_time,
       coalesce(elapsed_minutes, trunc(avg_elapsed_time), 0) AS crs_elapsed_time,
       coalesce(departure_delay, 0) AS dep_delay, arrival_delay, coalesce(avg_distance, 0) AS distance,
       day_of_week, week_of_year, day_of_month, quarter, season,
       is_weekend, is_holiday, is_near_holiday, is_holiday_period
FROM flights
JOIN calendar_days ON date_text = flight_date::VARCHAR
JOIN api_schedule_utc u USING (response_id, item_no)
LEFT JOIN route_stats USING (origin_airport_code, destination_airport_code)
LEFT JOIN airline_directory d USING (airline_code)
