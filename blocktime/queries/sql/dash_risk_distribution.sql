-- uses: tile_rows
SELECT risk_level, count(*) AS flight_count,
       (round(1000 * count(*) / sum(count(*)) OVER ()) / 10)::DECIMAL(4, 1) AS share_pct, risk_order
FROM tile_rows
GROUP BY risk_level, risk_order
