-- uses: phase_predictions_publish
SELECT (row_number() OVER (ORDER BY prediction_timestamp DESC, score_id, flight_phase))::INT AS sort_order,
       prediction_timestamp, fl_number, airline_name, origin_airport_code || ' → ' || destination_airport_code AS route,
       flight_date, round(dep_delay, 1) AS departure_delay_min,
       (delay_probability::DECIMAL(15, 14) * 100)::DECIMAL(4, 1) AS delay_probability_pct,
       predicted_delay, risk_category, flight_phase, model_version
FROM phase_predictions_publish
QUALIFY sort_order <= 100
