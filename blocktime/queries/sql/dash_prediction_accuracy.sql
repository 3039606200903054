-- uses: tile_rows
SELECT risk_level AS predicted_risk, actual_delayed, count(*) AS flight_count
FROM tile_rows
WHERE actual_delayed IN ('Yes', 'No')
GROUP BY ALL
