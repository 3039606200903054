WITH last_entries AS (
    SELECT *, CASE WHEN kind = 'metric' AND isfinite(metric_value) THEN metric_value END AS number
    FROM training_run_log
    QUALIFY row_number() OVER (PARTITION BY run_id, kind, name ORDER BY logged_at DESC, entry_id DESC) = 1
), described AS (
    SELECT r.*,
           coalesce(list(name || '=' || setting_value ORDER BY name)
                    FILTER (kind = 'setting' AND setting_value IS NOT NULL), []) AS settings,
           max(number) FILTER (name = 'cv_score') AS cv_score,
           max(number) FILTER (name = 'auc_roc') AS auc_roc,
           max(number) FILTER (name = 'accuracy') AS accuracy,
           max(number) FILTER (name = 'f1_score') AS f1_score,
           max(number) FILTER (name = 'precision') AS "precision",
           max(number) FILTER (name = 'recall') AS recall,
           max(number) FILTER (name = 'information_retained_pct') AS information_retained_pct
    FROM training_runs r LEFT JOIN last_entries USING (run_id)
    GROUP BY ALL
), ranked AS (
    SELECT *, CASE WHEN model IS NOT NULL AND auc_roc IS NOT NULL
                   THEN row_number() OVER (PARTITION BY model ORDER BY auc_roc DESC NULLS LAST, run_id DESC)
              END::INT AS auc_rank
    FROM described
)
SELECT *, coalesce(auc_rank = min(auc_rank) FILTER (model_version IS NOT NULL) OVER (PARTITION BY model), false)
              AS should_serve
FROM ranked
