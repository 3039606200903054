-- uses: tile_rows
WITH batches AS (
    SELECT prediction_timestamp, count(*) AS total_flights,
           count(*) FILTER (delay_risk_pre_dep = 'High') AS high_pre,
           count(*) FILTER (delay_risk_pre_dep = 'Medium') AS medium_pre,
           count(*) FILTER (delay_risk_pre_dep = 'Low') AS low_pre,
           count(*) FILTER (risk_level = 'High') AS high_in,
           count(*) FILTER (risk_level = 'Medium') AS medium_in,
           count(*) FILTER (risk_level = 'Low') AS low_in
    FROM tile_rows
    GROUP BY ALL
), routes AS (
    SELECT prediction_timestamp, list(route ORDER BY mean DESC, route)[:10] AS riskiest
    FROM (
        SELECT prediction_timestamp, route, round(avg(pre_h)) AS mean
        FROM tile_rows
        WHERE route IS NOT NULL AND pre_h IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT batches.*,
       (round(1000 * high_pre / total_flights) / 10)::DECIMAL(4, 1) AS high_pre_pct,
       (round(1000 * high_in / total_flights) / 10)::DECIMAL(4, 1) AS high_in_pct,
       coalesce(riskiest, []) AS top_routes
FROM batches LEFT JOIN routes USING (prediction_timestamp)
