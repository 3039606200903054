-- uses: dated_records
SELECT year(flight_date)::INT AS flight_year, month(flight_date)::INT AS flight_month, count(*) AS flight_count,
       avg(arr_delay) AS avg_arrival_delay, min(flight_date) AS first_date, max(flight_date) AS last_date
FROM dated_records
WHERE flight_date IS NOT NULL AND NOT isnan(arr_delay)
GROUP BY ALL
