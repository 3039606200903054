-- uses: silver_build
SELECT flight_date, flight_month, flight_year, day_of_week, week_of_year, day_of_month, quarter,
       coalesce(fl_number, 0) AS fl_number, coalesce(crs_elapsed_time, 0) AS crs_elapsed_time,
       coalesce(distance, 0) AS distance, coalesce(dep_delay, 0) AS dep_delay,
       coalesce(trunc(crs_dep_time / 100), 0)::INT AS dep_hour, coalesce(trunc(crs_arr_time / 100), 0)::INT AS arr_hour,
       is_weekend::INT AS is_weekend, is_holiday::INT AS is_holiday, is_near_holiday::INT AS is_near_holiday,
       is_holiday_period::INT AS is_holiday_period,
       airline_name, airline_code, origin_airport_code, destination_airport_code, season,
       (arrival_delay >= 15)::INT::DOUBLE AS label
FROM silver_build s
WHERE NOT isnan(arrival_delay)
  AND NOT isnan(coalesce(s.crs_elapsed_time, 0))
  AND NOT isnan(coalesce(s.distance, 0))
  AND NOT isnan(coalesce(s.dep_delay, 0))
