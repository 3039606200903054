-- uses: dated_records
WITH flights AS (
    SELECT year(flight_date) AS y, CASE WHEN NOT isnan(arr_delay) THEN arr_delay END AS delay
    FROM dated_records
    WHERE flight_date IS NOT NULL
)
SELECT period, count(y) AS flight_count, round(sum(delay) * 100 / count(delay)) / 100 AS avg_arrival_delay
FROM (VALUES ('excluded'), ('kept'), ('all')) AS periods(period)
LEFT JOIN flights ON period = 'all' OR (period = 'excluded') = (y = 2020)
GROUP BY period
