-- uses: tile_rows
SELECT (row_number() OVER (ORDER BY prediction_timestamp DESC, score_id))::INT AS sort_order, prediction_timestamp,
       airline_name, flight_number, route, flight_date, dep_delay AS departure_delay_mins,
       probability_delay_pre_pct AS pre_delay_prob, delay_risk_pre_dep AS pre_risk,
       pct AS in_delay_prob, risk_level AS in_risk, actual_delayed
FROM tile_rows
WHERE airline_code = 'QV' AND fl_number = 1234
QUALIFY sort_order <= 10
