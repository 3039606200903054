-- uses: ensemble_scores
WITH names AS (
    SELECT ['rf_pre', 'gbt_pre', 'rf_in', 'gbt_in', 'ensemble_pre', 'ensemble_in'] AS models
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY model ORDER BY p) + (count(*) OVER (PARTITION BY model, p) - 1) / 2 AS mid_rank
    FROM (
        SELECT unnest((SELECT models FROM names)) AS model, arrival_delay >= 15 AS late,
               unnest([prob_rf_pre, prob_gbt_pre, prob_rf_in, prob_gbt_in, prob_pre, prob_in]) AS p
        FROM ensemble_scores
    )
    WHERE late IS NOT NULL AND p IS NOT NULL
), counts AS (
    SELECT model, count(*) FILTER (late AND p >= 0.5) AS tp, count(*) FILTER (NOT late AND p >= 0.5) AS fp,
           count(*) FILTER (NOT late AND p < 0.5) AS tn, count(*) FILTER (late AND p < 0.5) AS fn,
           sum(mid_rank) FILTER (late) AS rank_sum
    FROM (SELECT unnest(models) AS model FROM names) LEFT JOIN ranked USING (model)
    GROUP BY model
)
SELECT model, tp, fp, tn, fn,
       (tp + tn) / greatest(tp + fp + tn + fn, 1) AS accuracy,
       tp / greatest(tp + fp, 1) AS precision,
       tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score,
       (f1_score * (tp + fn) + 2 * tn / greatest(2 * tn + fp + fn, 1) * (tn + fp)) / greatest(tp + fp + tn + fn, 1)
           AS weighted_f1,
       (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS auc_roc
FROM counts
