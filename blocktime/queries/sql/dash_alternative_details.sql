-- uses: recommend_alternatives
SELECT original_airline || original_flight AS your_flight, flight_date, origin || ' → ' || destination AS route,
       original_delay_prob AS your_delay_risk_pct, recommendation_rank AS option_number,
       alternative_airline || ' Flight ' || alternative_flight AS alternative,
       alternative_delay_prob AS alternative_delay_risk_pct, alternative_risk_level,
       improvement_percentage AS you_save_pct,
       CASE WHEN improvement_percentage >= 30 THEN 'Highly Recommended'
            WHEN improvement_percentage >= 20 THEN 'Recommended' ELSE 'Consider' END AS recommendation_level
FROM recommend_alternatives
WHERE recommendation_timestamp >= TIMESTAMP '2024-08-14 18:00:00'
