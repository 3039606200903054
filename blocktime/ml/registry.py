"""Experiment tracking and model registry: training runs, model versions and aliases, stored as lake tables."""

import json
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blocktime.errors import MissingModelError
from blocktime.functions.dates import utc_now
from blocktime.ml.encoding import Encoding
from blocktime.operators.ranking import latest_per_key
from blocktime.session import create_local_dataframe, run_concurrently
from blocktime.sources.lake import Batch, Lake

RUN_LOG = "run_log"
MODEL_VERSIONS = "model_versions"
MODEL_ALIASES = "model_aliases"
SERVING_ALIAS = "flight"
COMPARED_METRICS = (
    "cv_auc",
    "auc_roc",
    "accuracy",
    "precision",
    "recall",
    "f1_score",
    "weighted_f1",
)

_LOG_COLUMNS = (
    "run_id string, parent_run_id string, run_name string, kind string, key string, value string, "
    "logged_at timestamp_ntz"
)
_VERSION_COLUMNS = (
    "name string, version int, run_id string, family string, phase string, slots array<int>, input_size int, "
    "model_path string, encoding_path string, registered_at timestamp_ntz"
)
_ALIAS_COLUMNS = "alias string, name string, version int, set_at timestamp_ntz"


class RunLog:
    """Records the parameters and metrics of a training run, logging each step as a child run."""

    def __init__(self, lake: Lake, run: Batch) -> None:
        self._lake, self.run = lake, run
        self._entries: list[tuple] = []

    def log(
        self, step: str, params: Mapping[str, object], metrics: Mapping[str, object]
    ) -> None:
        for kind, values in (("param", params), ("metric", metrics)):
            for key, value in values.items():
                serialised = value if isinstance(value, str) else json.dumps(value)
                self._entries.append(
                    (
                        f"{self.run.id}/{step}",
                        self.run.id,
                        step,
                        kind,
                        key,
                        serialised,
                        utc_now(),
                    )
                )

    def save(self) -> None:
        self._lake.append(
            RUN_LOG,
            create_local_dataframe(self._lake.spark, self._entries, _LOG_COLUMNS),
            self.run.id,
        )


def compare_runs(lake: Lake, metrics: Sequence[str] = COMPARED_METRICS) -> DataFrame:
    """Return one row per run and logged model, with the metrics pivoted into columns."""
    log_df = lake.read_or_empty(RUN_LOG, _LOG_COLUMNS).filter(
        (col("kind") == "metric") & col("key").isin(*metrics)
    )
    by_model = log_df.groupBy(
        col("parent_run_id").alias("run_id"), col("run_name").alias("model")
    )
    return by_model.pivot("key", list(metrics)).agg(
        F.max(col("value").try_cast("double"))
    )
