-- uses: tile_rows
SELECT (row_number() OVER (ORDER BY pct DESC, score_id))::INT AS sort_order, airline_name, flight_number, route,
       flight_date, pct AS delay_probability, risk_level, dep_delay AS departure_delay_mins, prediction_timestamp
FROM tile_rows
WHERE risk_level = 'High'
QUALIFY sort_order <= 20
