-- uses: phase_predictions_publish
SELECT risk_category, flight_phase, count(*) AS prediction_count,
       (favg(delay_probability)::DECIMAL(15, 14) * 100)::DECIMAL(4, 1) AS avg_delay_prob_pct,
       list_position(['High Risk', 'Medium Risk', 'Low Risk', 'Very Low Risk'], risk_category)::INT AS risk_order
FROM phase_predictions_publish
GROUP BY risk_category, flight_phase
