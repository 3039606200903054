SELECT airline, count(*) AS flight_count, (row_number() OVER (ORDER BY count(*) DESC, airline))::INT AS sort_order
FROM flight_records
WHERE airline IS NOT NULL
GROUP BY airline
