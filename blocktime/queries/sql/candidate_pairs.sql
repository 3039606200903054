-- uses: tile_rows
-- Every pair of a high-risk flight and a clearly safer one of its batch, route and day.
WITH flights AS (
    SELECT *,
           CASE WHEN crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
                THEN crs_dep_time // 100 * 60 + crs_dep_time % 100 END AS departure_minute
    FROM tile_rows JOIN (SELECT DISTINCT score_id, crs_dep_time FROM flight_scores) USING (score_id)
    QUALIFY row_number() OVER (
        PARTITION BY prediction_timestamp, airline_code, fl_number, flight_date ORDER BY score_id DESC
    ) = 1
)
SELECT o.airline_code AS original_airline, o.fl_number AS original_flight, origin_airport_code AS origin,
       destination_airport_code AS destination, flight_date, o.pct AS original_delay_prob,
       o.dep_delay AS original_dep_delay, a.airline_name AS alternative_airline,
       a.airline_code AS alternative_airline_code, a.fl_number AS alternative_flight, a.pct AS alternative_delay_prob,
       a.risk_level AS alternative_risk_level, a.dep_delay AS alternative_dep_delay,
       (o.pct - a.pct)::DECIMAL(5, 2) AS improvement_percentage,
       (o.pct - a.pct + CASE a.risk_level WHEN 'Low' THEN 20 WHEN 'Medium' THEN 10 ELSE 0 END)::DECIMAL(5, 2)
           AS recommendation_score,
       prediction_timestamp AS recommendation_timestamp, a.departure_minute - o.departure_minute AS minutes_apart
FROM flights o
JOIN flights a USING (prediction_timestamp, origin_airport_code, destination_airport_code, flight_date)
WHERE o.risk_level = 'High' AND a.pct < o.pct - 10
