-- uses: gold_feature_rows
SELECT label, count(*) AS flight_count, (round(1000 * count(*) / sum(count(*)) OVER ()) / 10)::DECIMAL(4, 1) AS share_pct
FROM gold_feature_rows
GROUP BY label
