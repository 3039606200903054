-- uses: silver_build
WITH long AS (
    SELECT arrival_delay AS delay,
           unnest(['airline_name', 'airline_code', 'origin_airport_code', 'destination_airport_code', 'season',
                   'is_weekend', 'is_holiday', 'is_near_holiday', 'is_holiday_period']) AS factor,
           unnest([airline_name, airline_code, origin_airport_code, destination_airport_code, season,
                   is_weekend::TEXT, is_holiday::TEXT, is_near_holiday::TEXT, is_holiday_period::TEXT]) AS own_value
    FROM silver_build
    WHERE isfinite(arrival_delay)
), compared AS (
    SELECT factor, factor_value, delay, own_value IS NOT DISTINCT FROM factor_value AS has_value
    FROM long JOIN (SELECT DISTINCT factor, own_value AS factor_value FROM long) USING (factor)
)
SELECT factor, factor_value, count(*) FILTER (has_value) AS flight_count,
       count(*) FILTER (has_value AND delay >= 15) AS delayed_flights, delayed_flights / flight_count AS delay_rate,
       avg(delay) FILTER (has_value) AS avg_arrival_delay,
       CASE WHEN min(delay) < max(delay) AND NOT bool_and(has_value) THEN corr(delay, has_value::INT) END
           AS delay_correlation
FROM compared
GROUP BY factor, factor_value
