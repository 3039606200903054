"""Tests for statistics, sampling and train/test splits against brute-force NumPy and Python implementations."""

from collections import Counter
from math import sqrt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, year

from blocktime.operators.correlations import pairwise_correlations
from blocktime.operators.distributions import density_curves
from blocktime.operators.prediction_reports import daily_overview
from blocktime.operators.sampling import exact_sample, split_flights
from blocktime.operators.summaries import (
    MAX_SKETCH_POINTS,
    numeric_summary,
    build_partition_sketches,
)
from blocktime.queries import dashboard, exploration, history
from blocktime.session import create_local_dataframe
from tests.builders import NAN
from tests.comparison import assert_same_rows, connect


@pytest.fixture(params=["awkward_data", "small_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact_density(values, points):
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    return np.exp(-(((points[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1) / (
        bandwidth * sqrt(2 * np.pi)
    )


def assert_density_is_close(curve, values):
    curve = curve.sort_values("point_no")
    points = np.linspace(values.min(), values.max(), 200)
    expected = exact_density(values, points)
    assert curve.delay_minutes.to_numpy() == pytest.approx(points)
    assert np.abs(curve.density.to_numpy() - expected).max() < 0.001 * expected.max()


def test_numeric_summary_matches_numpy(spark, data_dir):
    records = pd.read_parquet(f"{data_dir}/flight_records.parquet")
    summary = exploration.numeric_summary(spark, data_dir).collect()

    assert len(summary) == 23
    for name, count, *stats in summary:
        values = records[name].dropna().to_numpy(float)
        assert count == len(values)
        if count:
            quantiles = np.quantile(
                values, [0, 0.25, 0.5, 0.75, 1], method="inverted_cdf"
            )
            assert stats == pytest.approx(
                [values.mean(), values.std(ddof=1), *quantiles]
            )
        else:
            assert stats == [None] * 7


def test_stddev_of_single_value_is_null(spark):
    summary_df = numeric_summary(
        create_local_dataframe(spark, [(3.0,), (NAN,)], "x double")
    )
    assert summary_df.collect() == [("x", 1, 3.0, None, 3.0, 3.0, 3.0, 3.0, 3.0)]


def test_summary_of_continuous_values_is_accurate_with_bounded_sketches(spark):
    df = spark.range(0, 400_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 1e9, 1e9 + id * rand(1)) AS x"
    )
    values = np.sort(df.toArrow()["x"].to_numpy())
    ((_, count, mean, stddev, min_value, *quartiles, max_value),) = numeric_summary(
        df
    ).collect()

    assert build_partition_sketches(df, ["x"]).selectExpr("sum(size(values))").first()[
        0
    ] <= 3 * (MAX_SKETCH_POINTS + 1)
    assert (count, min_value, max_value) == (len(values), values[0], values[-1])
    assert (mean, stddev) == pytest.approx(
        (values.mean(), values.std(ddof=1)), rel=1e-10
    )
    for fraction, quartile in zip((0.25, 0.5, 0.75), quartiles):
        assert (
            quartile
            in values[int((fraction - 0.001) * count) : int((fraction + 0.001) * count)]
        )


def test_delay_density_is_close_to_exact_kde(spark, data_dir):
    records = pd.read_parquet(f"{data_dir}/flight_records.parquet")
    curves = exploration.delay_density(spark, data_dir).toPandas()

    for measure in ("dep_delay", "arr_delay"):
        values = records[measure][records[measure].between(-50, 250)].to_numpy()
        assert_density_is_close(curves[curves.measure == measure], values)


def test_density_handles_narrow_peak_and_skips_constant_columns(spark):
    values = np.array([*np.linspace(0, 0.01, 20_000), 250.0])
    df = create_local_dataframe(
        spark, [(value, 5.0) for value in values], "peak double, constant double"
    )
    curves = density_curves(df, ["peak", "constant"]).toPandas()

    assert set(curves.measure) == {"peak"}
    assert_density_is_close(curves, values)


def test_correlations_are_numerically_stable_with_large_offsets_across_partitions(
    spark,
):
    df = spark.range(0, 25_000, numPartitions=2).selectExpr(
        "1e12 + id % 97 AS offset",
        "if(id % 5 = 0, NULL, id % 97 + id % 13) AS gappy",
        "if(id % 5 = 0, id, 0.1D) AS constant_beside_gappy",
    )
    actual = {
        (row.column_a, row.column_b): row.correlation
        for row in pairwise_correlations(df).collect()
    }
    expected = (df.toPandas() - [1e12, 0, 0]).corr()

    assert (
        actual.pop(("gappy", "constant_beside_gappy"))
        is actual.pop(("constant_beside_gappy", "gappy"))
        is None
    )
    assert actual == pytest.approx(
        {pair: expected.loc[pair] for pair in actual}, abs=1e-5
    )


def test_daily_overview_is_exact_at_low_cardinality(spark, data_dir):
    expected = connect(data_dir).sql("""
        SELECT prediction_timestamp::DATE, count(*), count(*) FILTER (list_avg([prob_rf_in, prob_gbt_in]) >= 0.7),
               count(DISTINCT (airline_code, fl_number, flight_date)),
               count(DISTINCT origin_airport_code || '/' || destination_airport_code), count(DISTINCT airline_code)
        FROM flight_scores GROUP BY 1
        """)
    assert_same_rows(
        dashboard.daily_overview_approx(spark, data_dir).collect(), expected.fetchall()
    )


def test_approx_distinct_counts_are_close_at_high_cardinality_and_ignore_duplicates(
    spark,
):
    day_df = spark.range(100_000).selectExpr(
        "TIMESTAMP_NTZ '2024-08-15 12:00' AS prediction_timestamp",
        "'AU' AS airline_code",
        "id AS fl_number",
        "DATE '2024-08-15' AS flight_date",
        "string(NULL) AS route",
        "'Low' AS delay_risk_in_flight",
    )
    counts, counts_with_duplicates = (
        daily_overview(df).first()[3:]
        for df in (day_df, day_df.union(day_df).repartition(3))
    )

    assert counts == counts_with_duplicates == (pytest.approx(100_000, rel=0.05), 0, 1)


def test_sample_has_exact_size_and_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(60_000).selectExpr(
        "if(id < 20000, NULL, id) AS a", "if(id < 20000, 1, NULL) AS b"
    )
    sample = Counter(exact_sample(df, 9_000).collect())

    assert sample.total() == 9_000
    assert sample == Counter(
        exact_sample(df.repartition(5).orderBy(desc("a")), 9_000).collect()
    )
    assert sample != Counter(exact_sample(df, 9_000, seed=1).collect())
    assert sample.pop((None, 1)) == pytest.approx(3_000, abs=200)
    assert set(sample.values()) == {1}
    assert sum(a < 40_000 for a, _ in sample) == pytest.approx(3_000, abs=200)


def test_small_sample_is_uniform_over_duplicates_regardless_of_partitioning(spark):
    # A quarter of the rows are unique; the rest form duplicate groups of 3, 700 and 150,000 rows.
    df = spark.range(600_000).selectExpr(
        "id % 4 AS kind", "id div 4 div array(1, 3, 700, 150000)[id % 4] AS value"
    )
    sample = Counter(exact_sample(df, 800).collect())

    assert sample == Counter(exact_sample(df.repartition(3), 800).collect())
    kind_counts = Counter(row.kind for row in sample.elements())
    assert kind_counts.total() == 800 and list(kind_counts.values()) == pytest.approx(
        [200] * 4, abs=45
    )


def test_flight_sample_returns_records_unchanged(spark, awkward_data):
    records_df = spark.read.parquet(f"{awkward_data}/flight_records.parquet")
    sample_df = exploration.flight_sample(
        spark, awkward_data, size=records_df.count() - 1
    )

    assert (
        sample_df.exceptAll(records_df).count(),
        records_df.exceptAll(sample_df).count(),
    ) == (0, 1)
    assert_same_rows(
        exploration.flight_sample(spark, awkward_data).collect(), records_df.collect()
    )


def test_split_ratio_holds_for_each_airline_and_year(spark, medium_data):
    flights_df = history.train_test_split(spark, medium_data)

    assert (
        flights_df.agg(F.sum("row_count")).first()[0]
        == history.gold_feature_rows(spark, medium_data).count()
    )
    for group_key in (lit("all"), col("airline_code"), year("flight_date")):
        counts_df = flights_df.groupBy(group_key).agg(
            F.count("*"), expr("count_if(data_split = 'test')")
        )
        for _, group_size, test_count in counts_df.collect():
            assert abs(test_count - 0.2 * group_size) <= 2 * sqrt(group_size) + 2


def test_flight_split_assignment_is_independent_of_other_rows(spark, small_data):
    features_df = history.gold_feature_rows(spark, small_data)
    subset_df = features_df.where("flight_year = 2022").repartition(3)
    assert set(split_flights(subset_df).collect()) < set(
        split_flights(features_df).collect()
    )
