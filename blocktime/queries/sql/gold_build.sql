-- uses: slot_lookup
SELECT airline_code, fl_number, flight_date, label,
       list_transform(
           [flight_month, flight_year, day_of_week, week_of_year, day_of_month, quarter, fl_number, crs_elapsed_time,
            distance, dep_delay, dep_hour, arr_hour, is_weekend, is_holiday, is_near_holiday, is_holiday_period]::DOUBLE[],
           lambda x, i: CASE WHEN deviations[i] = 0 THEN 0 ELSE (x - means[i]) / deviations[i] END
       ) AS scaled_values,
       [coalesce(slots['airline_name=' || airline_name], slots['airline_name']),
        coalesce(slots['airline_code=' || airline_code], slots['airline_code']),
        coalesce(slots['origin_airport_code=' || origin_airport_code], slots['origin_airport_code']),
        coalesce(slots['destination_airport_code=' || destination_airport_code], slots['destination_airport_code']),
        coalesce(slots['season=' || season], slots['season'])] AS category_slots,
       len(means)::INT AS vector_size
FROM gold_feature_rows, slot_lookup
