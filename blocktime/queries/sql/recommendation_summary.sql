-- uses: recommend_alternatives
WITH flights AS (
    SELECT prediction_timestamp, arg_max(risk_level, score_id) AS risk
    FROM tile_rows
    GROUP BY prediction_timestamp, airline_code, fl_number, flight_date
), batches AS (
    SELECT prediction_timestamp, count(*) FILTER (risk = 'High') AS high_risk_flights FROM flights GROUP BY ALL
)
SELECT prediction_timestamp, high_risk_flights,
       count(DISTINCT (original_airline, original_flight, flight_date)) FILTER (flight_date IS NOT NULL) AS flights_covered,
       count(recommendation_rank) AS recommendation_count,
       (round(avg((improvement_percentage * 100)::DOUBLE) / 10) / 10)::DECIMAL(4, 1) AS avg_improvement
FROM batches LEFT JOIN recommend_alternatives ON recommendation_timestamp = prediction_timestamp
GROUP BY ALL
