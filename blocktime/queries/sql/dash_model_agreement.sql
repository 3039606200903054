-- uses: tile_rows
SELECT risk_level, count(*) AS flight_count,
       (round(avg(rf_h)) / 100)::DECIMAL(5, 2) AS avg_rf_prediction,
       (round(avg(gbt_h)) / 100)::DECIMAL(5, 2) AS avg_gbt_prediction,
       (round(avg(in_h)) / 100)::DECIMAL(5, 2) AS avg_ensemble,
       (round(avg(abs(rf_h - gbt_h))) / 100)::DECIMAL(5, 2) AS avg_model_disagreement,
       risk_order
FROM tile_rows
GROUP BY ALL
