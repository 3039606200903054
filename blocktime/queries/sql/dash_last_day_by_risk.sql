-- uses: tile_rows
SELECT risk_level, count(*) AS recent_predictions, (round(avg(in_h)) / 100)::DECIMAL(5, 2) AS avg_delay_prob, risk_order
FROM tile_rows
WHERE prediction_timestamp >= TIMESTAMP '2024-08-14 18:00:00'
GROUP BY ALL
