-- uses: ensemble_scores
SELECT score_id, prediction_timestamp, airline_name, airline_code, fl_number,
       origin_airport_code || ' → ' || destination_airport_code AS route,
       origin_airport_code, destination_airport_code, flight_date, dep_delay,
       (prob_pre::DECIMAL(15, 14) * 100)::DECIMAL(5, 2) AS probability_delay_pre_pct,
       CASE WHEN prob_pre >= 0.7 THEN 'High' WHEN prob_pre >= 0.5 THEN 'Medium' ELSE 'Low' END AS delay_risk_pre_dep,
       (prob_in::DECIMAL(15, 14) * 100)::DECIMAL(5, 2) AS probability_delay_in_pct,
       CASE WHEN prob_in >= 0.7 THEN 'High' WHEN prob_in >= 0.5 THEN 'Medium' ELSE 'Low' END AS delay_risk_in_flight,
       (prob_rf_pre::DECIMAL(15, 14) * 100)::DECIMAL(5, 2) AS rf_pre_pct,
       (prob_gbt_pre::DECIMAL(15, 14) * 100)::DECIMAL(5, 2) AS gbt_pre_pct,
       (prob_rf_in::DECIMAL(15, 14) * 100)::DECIMAL(5, 2) AS rf_in_pct,
       (prob_gbt_in::DECIMAL(15, 14) * 100)::DECIMAL(5, 2) AS gbt_in_pct,
       CASE WHEN arrival_delay >= 15 THEN 'Yes' WHEN arrival_delay < 15 THEN 'No' ELSE 'Unknown' END AS actual_delayed,
       (arrival_delay >= 15)::INT::DOUBLE AS label
FROM ensemble_scores
