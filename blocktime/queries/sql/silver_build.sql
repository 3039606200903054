-- uses: dated_records, calendar_days
SELECT airline AS airline_name, upper(trim(airline_code, ' ')) AS airline_code, fl_number,
       upper(trim(origin, ' ')) AS origin_airport_code, upper(trim(dest, ' ')) AS destination_airport_code,
       flight_date, flight_month, flight_year, crs_dep_time, crs_arr_time, crs_elapsed_time, dep_delay,
       arr_delay AS arrival_delay, distance, day_of_week, week_of_year, day_of_month, quarter, season,
       is_weekend, is_holiday, is_near_holiday, is_holiday_period
FROM dated_records JOIN calendar_days USING (flight_date)
WHERE flight_year <> 2020
