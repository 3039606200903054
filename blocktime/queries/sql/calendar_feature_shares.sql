-- uses: silver_build
SELECT *, (round(1000 * flight_count / nullif(total_flights, 0)) / 10)::DECIMAL(4, 1) AS share_pct
FROM (
    SELECT unnest(['is_weekend', 'is_holiday', 'is_near_holiday']) AS flag,
           unnest([count(*) FILTER (is_weekend), count(*) FILTER (is_holiday), count(*) FILTER (is_near_holiday)]) AS flight_count,
           count(*) AS total_flights
    FROM silver_build
)
