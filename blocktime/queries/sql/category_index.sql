-- uses: gold_feature_rows
WITH names AS (
    SELECT ['airline_name', 'airline_code', 'origin_airport_code', 'destination_airport_code', 'season'] AS features
), occurrences AS (
    SELECT unnest((SELECT features FROM names)) AS feature,
           unnest([airline_name, airline_code, origin_airport_code, destination_airport_code, season]) AS category_value,
           1 AS n
    FROM gold_feature_rows
    UNION ALL
    SELECT unnest(features), NULL, 0 FROM names
)
SELECT feature,
       (row_number() OVER (PARTITION BY feature ORDER BY category_value IS NULL, sum(n) DESC, category_value) - 1)::INT
           AS value_index,
       category_value,
       sum(n)::BIGINT AS row_count
FROM occurrences
GROUP BY feature, category_value
