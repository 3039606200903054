"""Ridge regression for predicting arrival delay in minutes."""

from math import ceil

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, stddev_pop

from blocktime.errors import TrainingDataError
from blocktime.functions.risk import PHASES
from blocktime.ml.encoding import Encoding
from blocktime.ml.models import unknown_features
from blocktime.operators.sampling import TRAIN
from blocktime.session import checkpoint, map_concurrently

# Regularisation shrinks the coefficient of an airline or airport by half at this many training flights.
PRIOR_FLIGHTS = 500
# The solver caches each partition as vectors (about 60 MB at this row count) and scans it on every iteration.
PARTITION_FLIGHTS = 250_000


def predict_minutes(
    encoded_df: DataFrame, encoding: Encoding, solver: str = "l-bfgs"
) -> DataFrame:
    """Add `minutes_pre` and `minutes_in`, predicted by models fit to `arrival_delay` where `data_split` is 'train'.

    Ridge regression is used because arrival delay is almost linear in departure delay, well beyond the range
    that tree splits could cover. The L2 penalty shrinks the coefficients of rare airports toward zero and barely
    affects the standardised numeric features. L-BFGS supports any number of slots; the 'normal' solver needs only
    a single pass but is limited to 4,096.
    """
    train_df = encoded_df.filter(col("data_split") == TRAIN).select(
        "scaled_values", "category_slots", "arrival_delay"
    )
    row_count, label_std_dev = train_df.agg(
        count("*"), stddev_pop("arrival_delay")
    ).first()
    if row_count == 0:
        raise TrainingDataError("There are no training rows")
    if row_count > PARTITION_FLIGHTS:
        parallelism = encoded_df.sparkSession.sparkContext.defaultParallelism
        train_df = checkpoint(
            train_df.repartition(max(ceil(row_count / PARTITION_FLIGHTS), parallelism)),
            free_shuffles=True,
        )
    for phase in PHASES:
        vector_args = f"features_{phase}", unknown_features(phase)
        train_df, encoded_df = encoding.add_sparse_vectors(
            train_df, *vector_args
        ), encoding.add_sparse_vectors(encoded_df, *vector_args)

    def fit_phase_model(phase: str) -> LinearRegressionModel:
        # Spark divides the penalty by the label's standard deviation and weighs it against the mean squared error.
        reg_param = PRIOR_FLIGHTS / row_count * label_std_dev
        col_params = {
            "featuresCol": f"features_{phase}",
            "labelCol": "arrival_delay",
            "predictionCol": f"minutes_{phase}",
        }
        return LinearRegression(
            regParam=reg_param, standardization=False, solver=solver, **col_params
        ).fit(train_df)

    for model in map_concurrently(encoded_df.sparkSession, fit_phase_model, PHASES):
        encoded_df = model.transform(encoded_df).drop(model.getFeaturesCol())
    return encoded_df
