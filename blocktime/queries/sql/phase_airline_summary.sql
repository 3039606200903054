-- uses: phase_predictions_publish
SELECT *, (row_number() OVER (ORDER BY avg_delay_prob_pct DESC, airline_name NULLS LAST))::INT AS sort_order
FROM (
    SELECT airline_name, count(*) AS total_predictions, count(*) FILTER (delay_probability > 0.5) AS predicted_delays,
           (favg(delay_probability)::DECIMAL(15, 14) * 100)::DECIMAL(4, 1) AS avg_delay_prob_pct,
           (round(1000 * predicted_delays / total_predictions) / 10)::DECIMAL(4, 1) AS delay_rate_pct
    FROM phase_predictions_publish
    GROUP BY airline_name
)
