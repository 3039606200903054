-- uses: api_lookup_silver, manual_lookup_silver
-- The rows of the lookup gold table, without the time of the run.
SELECT lookup_mode, source_id, item_no, flight_date, flight_month, flight_year, day_of_week, week_of_year,
       day_of_month, quarter, fl_number, crs_elapsed_time, distance, dep_delay,
       crs_dep_time // 100 AS dep_hour, crs_arr_time // 100 AS arr_hour,
       is_weekend::INT AS is_weekend, is_holiday::INT AS is_holiday, is_near_holiday::INT AS is_near_holiday,
       is_holiday_period::INT AS is_holiday_period,
       airline_name, airline_code, origin_airport_code, destination_airport_code, season,
       (arrival_delay >= 15)::INT::DOUBLE AS label, true AS gold_validation_passed
FROM (
    SELECT 'API' AS lookup_mode, response_id AS source_id, * FROM api_lookup_silver
    UNION ALL BY NAME
    SELECT 'Manual' AS lookup_mode, request_id AS source_id, 1 AS item_no, * FROM manual_lookup_silver
)
