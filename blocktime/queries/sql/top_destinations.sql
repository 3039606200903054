SELECT dest, count(*) AS flight_count, (row_number() OVER (ORDER BY count(*) DESC, dest))::INT AS sort_order
FROM flight_records
WHERE dest IS NOT NULL
GROUP BY dest
QUALIFY sort_order <= 20
