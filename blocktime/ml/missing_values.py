"""Gradient-boosted trees for samples with missing values, which Spark's tree models do not support natively."""

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql.functions import col

from blocktime.ml.samples import Samples, get_training_split, with_class_weights
from blocktime.ml.trees import BOOSTED, TreeSettings
from blocktime.session import cached

NAN_SAFE_BOOSTING = TreeSettings(
    BOOSTED, trees=100, max_depth=10, min_leaf_rows=20, step_size=0.1, balanced=True
)
VALIDATION_SHARE = 0.1


def fit_nan_safe_boosting(
    samples: Samples, settings: TreeSettings = NAN_SAFE_BOOSTING
) -> PipelineModel:
    """Train a pipeline that imputes missing values with 0, adds missing indicators and fits boosted trees on both.

    Trees this deep overfit quickly, so `settings.trees` is an upper bound. An initial fit uses early stopping on a
    validation split to choose the number of rounds, then the final model is refit on all training rows.
    The same rule applies at any dataset size: if either split is empty, only one round is used.
    """
    feature_exprs = {}
    for index, name in enumerate(samples.features):
        feature_exprs[f"_value_{index}"] = f"coalesce(nanvl(`{name}`, NULL), 0D)"
        feature_exprs[f"_missing_{index}"] = f"double(isnull(nanvl(`{name}`, NULL)))"
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features"),
    ]
    vectors_df = PipelineModel(feature_stages).transform(samples.rows)
    is_validation = col("draw") < VALIDATION_SHARE
    with cached(
        with_class_weights(get_training_split(vectors_df, settings.seed)).withColumn(
            "held_out", is_validation
        )
    ) as train_df:
        can_validate = train_df.select("held_out").distinct().count() == 2
        num_rounds = (
            settings.fit(train_df, validationIndicatorCol="held_out").getNumTrees
            if can_validate
            else 1
        )
        return PipelineModel(
            [*feature_stages, replace(settings, trees=num_rounds).fit(train_df)]
        )
