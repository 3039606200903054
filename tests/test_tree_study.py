"""Tests for training and tuning tree models on prepared samples."""

import json
from dataclasses import replace

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array

from blocktime.errors import SchemaMismatchError
from blocktime.ml.grid_search import TREE_GRID, search_grid
from blocktime.ml.missing_values import NAN_SAFE_BOOSTING
from blocktime.ml.samples import Samples, get_training_split, with_class_weights
from blocktime.plans import tables, tree_study
from blocktime.sources.formats import read_table, write_source
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def samples(spark, medium_data, tmp_path_factory):
    df = read_table(spark, medium_data, "prepared_samples")
    csv_dir = tmp_path_factory.mktemp("samples")
    for split in ("train", "test"):
        write_source(
            df.filter(df.data_split == split).drop("sample_id", "data_split"),
            str(csv_dir / f"{split}.csv"),
        )
    return Samples.from_csv(
        spark, str(csv_dir / "train.csv"), str(csv_dir / "test.csv")
    )


@pytest.fixture(scope="module")
def telling_gaps(spark):
    """Samples where the only predictive signal is whether a feature is missing (null or NaN) or 0."""
    df = spark.range(600).selectExpr(
        "if(id % 5 = 0, 'test', 'train') AS data_split",
        "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE 0D END AS gappy",
        "double(NULL) AS never_known",
        "if(id = 599, 2D, double(id % 6 < 2)) AS late",
    )
    return Samples.of(df, target="late")


def test_class_weights_balance_the_classes(samples):
    train_df = with_class_weights(get_training_split(samples.complete().rows))
    weight_totals = dict(train_df.groupBy("label").sum("weight").collect())
    assert [weight_totals[0], weight_totals[1]] == pytest.approx(
        [train_df.count() / 2] * 2
    )


def test_grid_search_with_shared_fits_matches_independent_fits(samples):
    train_df = get_training_split(samples.complete().rows)
    variants = [(1, "sqrt"), (10, "log2"), (25, "sqrt")]
    grid = [
        replace(TREE_GRID[0], max_depth=depth, features_per_split=subset)
        for depth, subset in variants
    ]

    assert search_grid(train_df, 14, grid) == [
        search_grid(train_df, 14, [params])[0] for params in grid
    ]


def test_tune_tree_flags_and_saves_best_model(lake, samples):
    results = tree_study.tune_tree(
        lake, samples, [replace(TREE_GRID[2], max_depth=0), TREE_GRID[2]]
    ).collect()

    assert [result.is_best for result in results] == [False, True]
    assert (
        results[1].cv_f1 == pytest.approx(sum(results[1].fold_f1) / 3)
        and results[1].cv_f1 > 0.65
    )
    assert len((lake.root / "tree_study/decision_tree/*/model").matches()) == 1


def test_saved_gbt_model_distinguishes_missing_values_from_zero(lake, telling_gaps):
    scored_df, results = tree_study.train_nan_safe_gbt(
        lake, telling_gaps, replace(NAN_SAFE_BOOSTING, trees=3)
    )
    rescored_df = PipelineModel.load(f"{results['saved_in']}/model").transform(
        telling_gaps.rows
    )

    assert (
        scored_df.count(),
        results["train_rows"] + results["test_rows"],
        results["accuracy"],
    ) == (600, 599, 1.0)
    probabilities_df = rescored_df.select(vector_to_array(rescored_df.probability)[1])
    assert_same_rows(
        probabilities_df.collect(), scored_df.select("probability").collect()
    )


def test_gbt_reports_one_round_when_no_gain_can_be_measured(lake, spark):
    single_sample = Samples.of(
        spark.range(1).selectExpr("'train' AS data_split", "0D AS only", "1D AS late"),
        target="late",
    )
    assert tree_study.train_nan_safe_gbt(lake, single_sample)[1]["rounds"] == 1


def test_training_and_test_files_must_have_the_same_columns(spark, tmp_path):
    (tmp_path / "train.csv").write_text("a,b,late\n1,2,0\n")
    (tmp_path / "test.csv").write_text("b,a,late\n1,2,0\n")
    with pytest.raises(SchemaMismatchError):
        Samples.from_csv(spark, str(tmp_path / "train.csv"), str(tmp_path / "test.csv"))
