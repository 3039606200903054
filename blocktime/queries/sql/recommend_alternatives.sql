-- uses: candidate_pairs
SELECT * EXCLUDE (recommendation_timestamp, minutes_apart),
       (row_number() OVER (
           PARTITION BY recommendation_timestamp, original_airline, original_flight, flight_date
           ORDER BY recommendation_score DESC, alternative_airline_code, alternative_flight
       ))::INT AS recommendation_rank,
       recommendation_timestamp
FROM candidate_pairs
QUALIFY recommendation_rank <= 5
