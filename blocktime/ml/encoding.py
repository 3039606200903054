"""Feature vector encoding: the feature-to-slot mapping and the standardisation statistics for each slot.

A vector has one slot per numeric feature and one per categorical value, about 800 in total, but a flight has only
one active slot per categorical feature. Rows therefore store just their standardised numeric values
(`scaled_values`) and active slot indices (`category_slots`). All other values are derived from these and the encoding.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    max_by,
    struct,
)

from blocktime.errors import TrainingDataError
from blocktime.ml.vector_sources import ChosenSlots, WholeVectors
from blocktime.operators.features import (
    CATEGORY_FEATURES,
    FLAG_FEATURES,
    NUMERIC_FEATURES,
)
from blocktime.operators.joins import Dimension, estimate_total_bytes
from blocktime.operators.ranking import numbered
from blocktime.schemas import ROUTE_KEY
from blocktime.session import checkpoint, create_local_dataframe, run_concurrently

# Spark ML holds metadata for every input slot in a single process, which limits the size of full vectors.
# Raise the limit through the session config if that process has enough memory.
MAX_MODEL_SLOTS = 1_000_000
MAX_MODEL_SLOTS_SETTING = "spark.blocktime.maxModelSlots"

_SLOT_COLUMNS = "slot int, feature string, category_value string, mean double, std_dev double, centre double, is_category boolean"


@dataclass(frozen=True)
class FeatureSet:
    """The ordered input columns of a feature vector, and whether slots are centred before scaling."""

    numbers: tuple[str, ...]
    categories: tuple[str, ...]
    centred: bool = True


ALL_FEATURES = FeatureSet((*NUMERIC_FEATURES, *FLAG_FEATURES), CATEGORY_FEATURES)
COMPACT_FEATURES = FeatureSet(
    numbers=(
        "flight_month",
        "flight_year",
        "crs_elapsed_time",
        "distance",
        "dep_delay",
    ),
    categories=("airline_name", "airline_code", *ROUTE_KEY),
    centred=False,
)


def build_category_index(
    df: DataFrame, categorical_cols: Sequence[str] = CATEGORY_FEATURES
) -> DataFrame:
    """Index each feature's values from 0 by descending frequency. A final null entry covers null and unseen values."""
    ranked_df = _rank_category_values(df, categorical_cols)
    # Safe to broadcast: one row per categorical feature.
    offsets_df = ranked_df.groupBy("feature").agg(F.min("position").alias("start"))
    return ranked_df.join(broadcast(offsets_df), "feature").selectExpr(
        "feature", "position - start AS value_index", "category_value", "row_count"
    )


def compute_slot_statistics(
    df: DataFrame, features: FeatureSet = ALL_FEATURES
) -> DataFrame:
    """Return each slot's definition, mean and sample standard deviation. Empty input yields no slots.

    One-hot slots are binary, so their moments are derived from counts without building any vectors.
    """
    moments, ranked_df = run_concurrently(
        df.sparkSession,
        _compute_moments(df, features.numbers).collect,
        lambda: _rank_category_values(df, features.categories),
    )
    if not moments:
        return create_local_dataframe(df.sparkSession, [], _SLOT_COLUMNS)
    total = moments[0].total
    numeric_stats = [
        (
            slot,
            features.numbers[slot],
            None,
            mean,
            std_dev,
            mean if features.centred else 0.0,
            False,
        )
        for slot, _, mean, std_dev in moments
    ]
    frequency_sql = f"row_count / {total}"
    category_stats_df = ranked_df.selectExpr(
        f"position + {len(numeric_stats) - 1} AS slot",
        "feature",
        "category_value",
        f"{frequency_sql} AS mean",
        f"sqrt({frequency_sql} * ({total} - row_count) / {max(total - 1, 1)}) AS std_dev",
        f"{frequency_sql if features.centred else '0D'} AS centre",
        "true AS is_category",
    )
    return create_local_dataframe(
        df.sparkSession, numeric_stats, _SLOT_COLUMNS
    ).unionByName(category_stats_df)


class Encoding:
    """A fitted feature encoding. Save it by writing `slots`, and load it by passing that table to the constructor."""

    def __init__(self, slots: DataFrame) -> None:
        self.slots = checkpoint(slots)
        # One row per feature: a numeric feature's only slot, or a categorical feature's last (null/unseen) slot.
        features = (
            self.slots.groupBy("feature")
            .agg(max_by(struct("*"), "slot"), estimate_total_bytes())
            .collect()
        )
        last_slots = sorted(
            (last_slot for _, last_slot, _ in features), key=lambda row: row.slot
        )
        self._bytes = {name: size_bytes for name, _, size_bytes in features}
        self._numbers = {row.feature: row for row in last_slots if not row.is_category}
        self._categories = {
            row.feature: range(prev_slot + 1, row.slot + 1)
            for prev_slot, row in zip(
                [-1, *(row.slot for row in last_slots)], last_slots
            )
            if row.is_category
        }
        self.size = last_slots[-1].slot + 1 if last_slots else 0

    @classmethod
    def fit(cls, df: DataFrame, features: FeatureSet = ALL_FEATURES) -> "Encoding":
        return cls(compute_slot_statistics(df, features))

    def slot_of(self, numeric_feature: str) -> int:
        return self._numbers[numeric_feature].slot

    def encode(self, df: DataFrame) -> DataFrame:
        """Add `scaled_values`, `category_slots` and `vector_size` to a DataFrame containing the feature columns."""
        for name in self._categories:
            feature_slots_df = self.slots.filter(col("feature") == name)
            lookup_df = feature_slots_df.selectExpr(
                f"category_value AS {name}", f"slot AS _{name}"
            )
            df = Dimension(lookup_df, self._bytes[name]).joined_to(df, [name])
        scaled_exprs = (
            _standardise_sql(name, stats) for name, stats in self._numbers.items()
        )
        slot_exprs = (
            f"coalesce(_{name}, {slots[-1]})"
            for name, slots in self._categories.items()
        )
        encoded_cols = {
            "scaled_values": expr(
                f"CAST(array({', '.join(scaled_exprs)}) AS array<double>)"
            ),
            "category_slots": expr(
                f"CAST(array({', '.join(slot_exprs)}) AS array<int>)"
            ),
            "vector_size": lit(self.size),
        }
        return df.withColumns(encoded_cols).drop(
            *(f"_{name}" for name in self._categories)
        )

    def slot_values(self, slots: Sequence[int]) -> Column:
        """Return an array column with an encoded row's standardised values for `slots`, in the given order."""
        slot_stats = {
            row.slot: row
            for row in self.slots.filter(col("slot").isin(*slots)).collect()
        }
        category_positions = {
            name: position for position, name in enumerate(self._categories)
        }

        def build_slot_sql(stats: Row) -> str:
            if not stats.is_category:
                return f"get(scaled_values, {stats.slot})"
            is_active = f"get(category_slots, {category_positions[stats.feature]}) = {stats.slot}"
            return f"if({is_active}, {_standardise_sql('1', stats)}, {_standardise_sql('0', stats)})"

        return expr(
            f"CAST(array({', '.join(build_slot_sql(slot_stats[slot]) for slot in slots)}) AS array<double>)"
        )

    def chosen_slots(self, slots: Sequence[int]) -> ChosenSlots:
        """Return a vector source that computes `slot_values` from encoded rows inside a task."""
        categories = {}
        for row in self.slots.filter(
            col("is_category") & col("slot").isin(*slots)
        ).collect():
            scaled_values = (
                (value - row.centre) / row.std_dev if row.std_dev else 0.0
                for value in (1, 0)
            )
            categories[row.slot] = (
                list(self._categories).index(row.feature),
                *scaled_values,
            )
        return ChosenSlots(tuple(slots), categories)

    def add_sparse_vectors(
        self,
        encoded_df: DataFrame,
        output_col: str,
        exclude: Sequence[str] = (),
        scale_categories: bool = False,
    ) -> DataFrame:
        """Add full Spark ML feature vectors, omitting the numeric features in `exclude`.

        One-hot slots are not centred, as that would make the vectors dense. Active slots hold 1 or, with
        `scale_categories`, 1 divided by the slot's standard deviation.
        """
        max_slots = int(
            encoded_df.sparkSession.conf.get(
                MAX_MODEL_SLOTS_SETTING, str(MAX_MODEL_SLOTS)
            )
        )
        if self.size > max_slots:
            raise TrainingDataError(
                f"The vector has {self.size} slots, but {MAX_MODEL_SLOTS_SETTING} is {max_slots}"
            )
        numeric_cols = {
            f"_{name}": row.slot
            for name, row in self._numbers.items()
            if name not in exclude
        }
        index_cols, ohe_cols = (
            [f"_{name}_{suffix}" for name in self._categories]
            for suffix in ("index", "hot")
        )
        inputs_df = encoded_df.select(
            "*",
            *(
                expr(f"scaled_values[{slot}] AS {name}")
                for name, slot in numeric_cols.items()
            ),
            *(
                # Providing the cardinality as metadata saves the encoder a pass over the data.
                expr(f"category_slots[{position}] - {slots[0]}").alias(
                    name, metadata=nominal_metadata(len(slots))
                )
                for position, (name, slots) in enumerate(
                    zip(index_cols, self._categories.values())
                )
            ),
        )
        encoder = OneHotEncoder(
            inputCols=index_cols, outputCols=ohe_cols, dropLast=False
        ).fit(inputs_df)
        vectors_df = VectorAssembler(
            inputCols=[*numeric_cols, *ohe_cols], outputCol="_vector"
        ).transform(encoder.transform(inputs_df))
        vectors_df = vectors_df.drop(*numeric_cols, *index_cols, *ohe_cols)
        if not scale_categories:
            return vectors_df.withColumnRenamed("_vector", output_col)
        scale_factors = [1.0] * len(numeric_cols) + self._category_scales()
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(scale_factors),
            inputCol="_vector",
            outputCol=output_col,
        )
        return scaler.transform(vectors_df).drop("_vector")

    def whole_vectors(
        self, exclude: Sequence[str] = (), scale_categories: bool = False
    ) -> WholeVectors:
        """Return a vector source that computes the `add_sparse_vectors` output from encoded rows inside a task."""
        numeric_slots = [
            row.slot for name, row in self._numbers.items() if name not in exclude
        ]
        active_values = (
            np.array(self._category_scales())
            if scale_categories
            else np.ones(self.size - len(self._numbers))
        )
        return WholeVectors(numeric_slots, active_values)

    def _category_scales(self) -> list[float]:
        std_devs = sorted(
            self.slots.filter("is_category").select("slot", "std_dev").collect()
        )
        return [1 / std_dev if std_dev else 0.0 for _, std_dev in std_devs]


def nominal_metadata(cardinality: int) -> dict:
    """Return Spark ML metadata for a nominal column with values from 0 to `cardinality` - 1."""
    return {"ml_attr": {"type": "nominal", "num_vals": cardinality}}


def _compute_moments(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Return each numeric feature's slot, count, mean and standard deviation, with no rounding error for constants."""
    values_df = df.selectExpr(
        f"posexplode(array({', '.join(f'double({name})' for name in numeric_cols)})) AS (slot, x)"
    )
    return values_df.groupBy("slot").agg(
        count("*").alias("total"),
        expr("if(min(x) = max(x), min(x), avg(x)) AS mean"),
        expr("if(min(x) = max(x), 0D, stddev_samp(x)) AS std_dev"),
    )


def _rank_category_values(df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """Return every categorical value with its `row_count` and 1-based `position` in slot order."""
    observed_df = df.unpivot(
        [], list(categorical_cols), "feature", "category_value"
    ).withColumn("rows", lit(1))
    fallback_df = create_local_dataframe(
        df.sparkSession,
        [(name, None, 0) for name in categorical_cols],
        "a string, b string, c int",
    )
    counts_df = (
        observed_df.union(fallback_df)
        .groupBy("feature", "category_value")
        .agg(F.sum("rows").alias("row_count"))
    )
    category_order = array_position(lit(list(categorical_cols)), col("feature"))
    slot_order = [
        category_order,
        isnull("category_value"),
        desc("row_count"),
        "category_value",
    ]
    return numbered(counts_df, slot_order, "position")


def _standardise_sql(value_sql: str, stats: Row) -> str:
    return (
        f"({value_sql} - double('{stats.centre}')) / double('{stats.std_dev}')"
        if stats.std_dev
        else "0D"
    )
