-- uses: recommend_alternatives
SELECT *, (row_number() OVER (ORDER BY avg_improvement DESC, alternative_airline NULLS LAST))::INT AS sort_order
FROM (
    SELECT alternative_airline, count(*) AS times_recommended,
           (round(avg((improvement_percentage * 100)::DOUBLE) / 10) / 10)::DECIMAL(4, 1) AS avg_improvement,
           (round(avg((alternative_delay_prob * 100)::DOUBLE) / 10) / 10)::DECIMAL(4, 1) AS avg_delay_prob
    FROM recommend_alternatives
    WHERE recommendation_rank = 1
    GROUP BY alternative_airline
    HAVING count(*) >= 2
)
