"""Preprocessed samples: numeric features encoded upstream and already split into training and test sets."""

from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from blocktime.errors import SchemaMismatchError
from blocktime.ml.trees import training_rows
from blocktime.operators.sampling import SEED, TEST, TRAIN
from blocktime.schemas import DOUBLE, struct_of
from blocktime.sources.formats import CSV_DIALECT, require_source


@dataclass(frozen=True)
class Samples:
    """A dataset whose `rows` contain `data_split`, the `features` columns and a `label` of 0, 1 or null."""

    rows: DataFrame
    features: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, target: str, id_cols: tuple[str, ...] = ()) -> "Samples":
        """Create samples using every column except `data_split`, `target` and `id_cols` as a feature."""
        features = tuple(
            name for name in df.columns if name not in ("data_split", target, *id_cols)
        )
        target_col = col(f"`{target}`")
        return cls(
            df.withColumn(
                "label", when(target_col == 1, 1.0).when(target_col == 0, 0.0)
            ),
            features,
        )

    @classmethod
    def from_csv(
        cls, spark: SparkSession, train_path: str, test_path: str
    ) -> "Samples":
        """Read samples from CSV files with a header. All columns must be numeric, and the last is the target."""
        paths = {TRAIN: train_path, TEST: test_path}
        for path in paths.values():
            require_source(spark, path)
        train_cols, test_cols = (
            spark.read.csv(path, header=True, **CSV_DIALECT).columns
            for path in paths.values()
        )
        if train_cols != test_cols:
            raise SchemaMismatchError(
                f"The training file has the columns {train_cols}, but the test file {test_cols}"
            )
        schema = struct_of(**dict.fromkeys(train_cols, DOUBLE))
        reader = spark.read.schema(schema).options(
            header=True, mode="FAILFAST", **CSV_DIALECT
        )
        train_df, test_df = (
            reader.csv(path).withColumn("data_split", lit(split))
            for split, path in paths.items()
        )
        return cls.of(train_df.unionByName(test_df), target=train_cols[-1])

    def missing_features(self) -> Column:
        """Count the null or NaN features in each row."""
        return expr(
            " + ".join(f"int(isnull(nanvl(`{name}`, NULL)))" for name in self.features)
        )

    def complete(self) -> "Samples":
        """Filter to labelled samples with no missing values and add the `features` vector column."""
        complete_df = self.rows.filter(
            isnotnull("label") & (self.missing_features() == 0)
        )
        vector = array_to_vector(array(*(f"`{name}`" for name in self.features)))
        return replace(self, rows=complete_df.withColumn("features", vector))

    def check(self) -> DataFrame:
        """Report missing values, class balance and class weights per split, and the model family the data supports."""
        label_count = count("label")
        class_counts = [count_if(col("label") == label) for label in (0, 1)]
        stats_df = (
            self.rows.withColumn("missing", self.missing_features())
            .groupBy("data_split")
            .agg(
                count("*").alias("row_count"),
                F.sum("missing").alias("missing_cells"),
                count_if(col("missing") > 0).alias("incomplete_rows"),
                count_if(isnull("label")).alias("bad_labels"),
                try_divide(class_counts[1], label_count).alias("positive_rate"),
                *(
                    try_divide(label_count, 2 * n).alias(f"weight_{label}")
                    for label, n in enumerate(class_counts)
                ),
            )
        )
        has_missing = (
            F.sum(col("missing_cells") + col("bad_labels")).over(Window.partitionBy())
            > 0
        )
        return stats_df.withColumn(
            "model_route",
            when(has_missing, "nan_safe_boosting").otherwise("decision_tree"),
        )


def get_training_split(vectors_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Apply `training_rows` to the labelled training samples. Test samples are excluded to prevent leakage."""
    labelled_df = vectors_df.filter((col("data_split") == TRAIN) & isnotnull("label"))
    return training_rows(labelled_df.select("features", "label"), seed)


def with_class_weights(df: DataFrame) -> DataFrame:
    """Add a `weight` column of balanced class weights: total count / (2 * class count)."""
    class_counts = dict(df.groupBy("label").count().collect())
    weight_0, weight_1 = (
        sum(class_counts.values()) / (2 * class_counts.get(label, 1))
        for label in (0.0, 1.0)
    )
    return df.withColumn(
        "weight", when(col("label") == 1, weight_1).otherwise(weight_0)
    )
