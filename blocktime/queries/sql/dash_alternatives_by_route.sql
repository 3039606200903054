-- uses: recommend_alternatives
SELECT origin || ' → ' || destination AS route,
       count(DISTINCT original_airline || original_flight) AS delayed_flights, count(*) AS total_alternatives,
       (round(avg((improvement_percentage * 100)::DOUBLE) / 10) / 10)::DECIMAL(4, 1) AS avg_improvement_pct,
       (round(avg((original_delay_prob * 100)::DOUBLE) / 10) / 10)::DECIMAL(4, 1) AS avg_original_delay,
       (round(avg((alternative_delay_prob * 100)::DOUBLE) / 10) / 10)::DECIMAL(4, 1) AS avg_alternative_delay
FROM recommend_alternatives
GROUP BY origin, destination
