-- uses: tile_rows
SELECT 'Pre-Departure' AS model, (round(avg(pre_h)) / 100)::DECIMAL(5, 2) AS avg_delay_prob,
       count(*) FILTER (delay_risk_pre_dep = 'High') AS high_risk_count,
       count(*) FILTER (delay_risk_pre_dep = 'Medium') AS medium_risk_count,
       count(*) FILTER (delay_risk_pre_dep = 'Low') AS low_risk_count
FROM tile_rows
UNION ALL
SELECT 'In-Flight', (round(avg(in_h)) / 100)::DECIMAL(5, 2), count(*) FILTER (risk_level = 'High'),
       count(*) FILTER (risk_level = 'Medium'), count(*) FILTER (risk_level = 'Low')
FROM tile_rows
