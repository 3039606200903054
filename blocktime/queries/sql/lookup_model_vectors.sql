-- uses: lookup_features, slot_lookup
WITH raw AS (
    SELECT lookup_mode, source_id, item_no, label, means, deviations,
           [flight_month, flight_year, day_of_week, week_of_year, day_of_month, quarter, fl_number, crs_elapsed_time,
            distance, dep_delay, dep_hour, arr_hour, is_weekend, is_holiday, is_near_holiday, is_holiday_period]::DOUBLE[]
               AS numbers,
           [coalesce(slots['airline_name=' || airline_name], slots['airline_name']),
            coalesce(slots['airline_code=' || airline_code], slots['airline_code']),
            coalesce(slots['origin_airport_code=' || origin_airport_code], slots['origin_airport_code']),
            coalesce(slots['destination_airport_code=' || destination_airport_code], slots['destination_airport_code']),
            coalesce(slots['season=' || season], slots['season'])] AS ones,
           [9, 10, 11, 47, 23, 817, 42, 43, 451, 3, 0, 814, 1, 30, 444, 19, 36, 17, 27, 8,
            28, 37, 484, 16, 7, 434, 5, 6, 54, 35, 24, 52, 57, 2, 816, 38, 15, 50, 46, 73] AS wanted
    FROM lookup_features, slot_lookup
), scaled AS (
    SELECT *,
           [CASE WHEN deviations[s + 1] = 0 THEN 0
                 ELSE (coalesce(numbers[s + 1], list_contains(ones, s)::INT) - means[s + 1]) / deviations[s + 1] END
            FOR s IN wanted IF s < len(means)] AS features_in
    FROM raw
)
SELECT lookup_mode, source_id, item_no, features_in[2:] AS features_pre, features_in, label
FROM scaled
