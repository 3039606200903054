"""Compare logged training runs to select the serving version of each model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    desc,
    isnotnull,
    sort_array,
    struct,
    transform,
    when,
)

from blocktime.operators.joins import Dimension
from blocktime.operators.ranking import latest_per_key, add_row_number_per_group
from blocktime.session import checkpoint

RUN_METRICS = (
    "cv_score",
    "auc_roc",
    "accuracy",
    "f1_score",
    "precision",
    "recall",
    "information_retained_pct",
)


def compare_logged_runs(runs: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return every run with its settings, metrics, per-model `auc_rank` and `should_serve` flag.

    Runs without a model or ROC AUC are not ranked, and ties go to the later run. For each model, `should_serve`
    marks the highest-ranked run that has a registered model version.
    """
    enriched_df = checkpoint(
        runs.join(_pivot_latest_log_values(run_log, RUN_METRICS), "run_id", "left")
    )
    candidates_df = enriched_df.select(
        "run_id", "model", "model_version", "auc_roc"
    ).dropna(subset=["model", "auc_roc"])
    ranked_df = add_row_number_per_group(
        candidates_df, ["model"], [desc("auc_roc"), desc("run_id")], "auc_rank"
    )
    serving_ranks_df = (
        ranked_df.dropna(subset="model_version")
        .groupBy("model")
        .agg(F.min("auc_rank").alias("serving_rank"))
    )
    run_ranks_df = (
        Dimension.of(serving_ranks_df)
        .joined_to(ranked_df, ["model"])
        .select("run_id", "auc_rank", "serving_rank")
    )
    return enriched_df.join(run_ranks_df, "run_id", "left").selectExpr(
        *runs.columns,
        "coalesce(settings, array()) AS settings",
        *RUN_METRICS,
        "auc_rank",
        "coalesce(auc_rank = serving_rank, false) AS should_serve",
    )


def _pivot_latest_log_values(run_log: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Pivot the log to one row per run, using the latest entry for each setting and metric.

    A metric whose latest value is null or non-finite becomes null instead of falling back to an earlier entry.
    """
    is_setting = col("kind") == "setting"
    is_metric = col("kind") == "metric"
    value = col("metric_value")
    filtered_df = run_log.filter(is_setting | (is_metric & col("name").isin(*metrics)))
    latest_df = latest_per_key(
        filtered_df, ["run_id", "kind", "name"], ["logged_at", "entry_id"]
    )
    setting = when(
        is_setting & isnotnull("setting_value"), struct("name", "setting_value")
    )
    sorted_settings = sort_array(collect_list(setting))
    finite_value = when(is_metric & (F.abs(value) < float("inf")), value)
    return latest_df.groupBy("run_id").agg(
        transform(
            sorted_settings, lambda x: concat_ws("=", x["name"], x["setting_value"])
        ).alias("settings"),
        *(
            F.max(when(col("name") == metric, finite_value)).alias(metric)
            for metric in metrics
        ),
    )
