-- uses: tile_rows
SELECT (row_number() OVER (ORDER BY pre_h DESC, score_id))::INT AS sort_order, airline_name, flight_number, route,
       flight_date, probability_delay_pre_pct AS delay_probability, delay_risk_pre_dep AS risk_level,
       prediction_timestamp
FROM tile_rows
WHERE delay_risk_pre_dep = 'High' AND flight_date >= DATE '2024-08-15'
QUALIFY sort_order <= 20
