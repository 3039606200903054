-- uses: category_index
WITH numbers AS (
    SELECT unnest(range(16)) AS slot,
           unnest(['flight_month', 'flight_year', 'day_of_week', 'week_of_year', 'day_of_month', 'quarter',
                   'fl_number', 'crs_elapsed_time', 'distance', 'dep_delay', 'dep_hour', 'arr_hour',
                   'is_weekend', 'is_holiday', 'is_near_holiday', 'is_holiday_period']) AS feature,
           unnest([flight_month, flight_year, day_of_week, week_of_year, day_of_month, quarter,
                   fl_number, crs_elapsed_time, distance, dep_delay, dep_hour, arr_hour,
                   is_weekend, is_holiday, is_near_holiday, is_holiday_period]::DOUBLE[]) AS x
    FROM gold_feature_rows
), categories AS (
    SELECT *,
           15 + row_number() OVER (ORDER BY list_position(
               ['airline_name', 'airline_code', 'origin_airport_code', 'destination_airport_code', 'season'], feature
           ), value_index) AS slot,
           sum(row_count) OVER (PARTITION BY feature) AS total
    FROM category_index
)
SELECT slot::INT AS slot, feature, NULL::VARCHAR AS category_value, avg(x) AS mean, coalesce(stddev_samp(x), 0) AS std_dev
FROM numbers
GROUP BY slot, feature
UNION ALL
SELECT slot::INT, feature, category_value, row_count / total AS mean,
       sqrt((row_count * (1 - mean) ^ 2 + (total - row_count) * mean ^ 2) / greatest(total - 1, 1))
FROM categories
WHERE total > 0
