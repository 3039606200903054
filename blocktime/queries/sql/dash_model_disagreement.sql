-- uses: tile_rows
SELECT (row_number() OVER (ORDER BY abs(rf_h - gbt_h) DESC, score_id))::INT AS sort_order, airline_name,
       flight_number, route, rf_in_pct AS rf_prediction, gbt_in_pct AS gbt_prediction, pct AS ensemble_prediction,
       abs(rf_in_pct - gbt_in_pct)::DECIMAL(5, 2) AS model_disagreement, risk_level
FROM tile_rows
WHERE abs(rf_in_pct - gbt_in_pct) > 15
QUALIFY sort_order <= 20
