-- uses: phase_predictions_publish
SELECT (row_number() OVER (ORDER BY avg_delay_prob_pct DESC, origin NULLS LAST, destination NULLS LAST))::INT AS sort_order,
       origin || ' → ' || destination AS route, total_predictions, avg_delay_prob_pct, predicted_delays
FROM (
    SELECT origin_airport_code AS origin, destination_airport_code AS destination, count(*) AS total_predictions,
           (favg(delay_probability)::DECIMAL(15, 14) * 100)::DECIMAL(4, 1) AS avg_delay_prob_pct,
           count(*) FILTER (delay_probability > 0.5) AS predicted_delays
    FROM phase_predictions_publish
    GROUP BY ALL
    HAVING count(*) >= 2
)
QUALIFY sort_order <= 20
