-- uses: dated_records
SELECT count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE flight_records))::INT AS column_count,
       min(flight_date) AS first_date, max(flight_date) AS last_date, count(DISTINCT flight_date) AS days_with_flights,
       count(*) - count(flight_date) AS rows_without_date
FROM dated_records
