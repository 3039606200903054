-- uses: phase_predictions_publish
SELECT (row_number() OVER (ORDER BY abs(probability_change) DESC, fl_number, airline_name NULLS LAST))::INT AS sort_order, *
FROM (
    SELECT fl_number, airline_name,
           max(pct) FILTER (flight_phase = 'pre') AS pre_departure_prob,
           max(pct) FILTER (flight_phase = 'in') AS in_flight_prob,
           (in_flight_prob - pre_departure_prob)::DECIMAL(4, 1) AS probability_change
    FROM (SELECT *, (delay_probability::DECIMAL(15, 14) * 100)::DECIMAL(4, 1) AS pct FROM phase_predictions_publish)
    GROUP BY fl_number, airline_name
)
QUALIFY sort_order <= 20
