"""Test the compact feature encoding against full vectors from Spark ML's indexer, encoder and scaler."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)

from blocktime.errors import TrainingDataError
from blocktime.ml.encoding import (
    ALL_FEATURES,
    MAX_MODEL_SLOTS_SETTING,
    Encoding,
    FeatureSet,
)
from blocktime.queries.history import gold_feature_rows
from blocktime.session import create_local_dataframe, clone_session


def encode_with_ml_pipeline(df, features):
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in features.categories]
        for suffix in ("index", "hot")
    )
    stages = [
        StringIndexer(
            inputCols=list(features.categories),
            outputCols=index_cols,
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols, dropLast=False),
        VectorAssembler(inputCols=[*features.numbers, *one_hot_cols], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="standard", withMean=features.centred),
    ]
    return Pipeline(stages=stages).fit(df).transform(df)


def test_compact_encoding_matches_ml_pipeline_in_every_slot(spark, small_data):
    features_df = gold_feature_rows(spark, small_data).filter("flight_month = 1")
    encoding = Encoding.fit(features_df)
    encoded_df = encoding.encode(encode_with_ml_pipeline(features_df, ALL_FEATURES))

    for expected, actual in encoded_df.select(
        "standard", encoding.slot_values(range(encoding.size))
    ).collect():
        np.testing.assert_allclose(actual, expected.toArray(), atol=1e-9)


@pytest.fixture(scope="module")
def tiny_encoding(spark):
    rows = [
        (0.1, float(i), airline) for i, airline in enumerate(["b", "b", "", "a", None])
    ]
    df = create_local_dataframe(
        spark, rows, "constant double, dep_delay double, airline string"
    )
    return Encoding.fit(df, FeatureSet(("constant", "dep_delay"), ("airline",)))


def test_null_and_unseen_values_share_last_slot(spark, tiny_encoding):
    slots = {"b": 2, "": 3, "a": 4, None: 5, "B": 5}
    schema = "constant double, dep_delay double, airline string"
    df = create_local_dataframe(
        spark, [(9.0, 2.0, airline) for airline in slots], schema
    )

    for row in tiny_encoding.encode(df).collect():
        assert (row.scaled_values, row.category_slots, row.vector_size) == (
            [0.0, 0.0],
            [slots[row.airline]],
            6,
        )


def test_model_slot_limit_is_configurable(spark, tiny_encoding):
    with pytest.raises(TrainingDataError, match="has 6 slots"):
        tiny_encoding.add_sparse_vectors(
            clone_session(spark, {MAX_MODEL_SLOTS_SETTING: "5"}).range(1), "features"
        )
