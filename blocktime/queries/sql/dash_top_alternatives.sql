-- uses: recommend_alternatives
SELECT (row_number() OVER (
           ORDER BY improvement_percentage DESC, recommendation_timestamp, original_airline, original_flight,
                    flight_date, recommendation_rank
       ))::INT AS sort_order,
       original_airline || original_flight AS delayed_flight, origin || ' → ' || destination AS route,
       original_delay_prob, alternative_airline || ' ' || alternative_flight AS recommended_flight,
       alternative_delay_prob, alternative_risk_level, improvement_percentage, recommendation_rank
FROM recommend_alternatives
WHERE recommendation_rank <= 3
QUALIFY sort_order <= 20
