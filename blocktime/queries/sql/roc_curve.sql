-- uses: predictions_publish
WITH scored AS (
    SELECT label, unnest(['pre', 'in']) AS flight_phase,
           unnest([probability_delay_pre_pct, probability_delay_in_pct]) AS threshold_pct
    FROM predictions_publish
)
SELECT DISTINCT flight_phase, threshold_pct,
       (sum(label) OVER at_least)::BIGINT AS true_positives,
       (sum(1 - label) OVER at_least)::BIGINT AS false_positives,
       true_positives / nullif(sum(label) OVER (PARTITION BY flight_phase), 0) AS tpr,
       false_positives / nullif(sum(1 - label) OVER (PARTITION BY flight_phase), 0) AS fpr
FROM scored
WHERE label IS NOT NULL AND threshold_pct IS NOT NULL
WINDOW at_least AS (PARTITION BY flight_phase ORDER BY threshold_pct DESC)
