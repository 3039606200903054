"""Evaluate the model queries on held-out flights using production settings."""

import pytest

from blocktime.queries import lookups, serving
from tests.comparison import brute_force_alternatives, roc_auc

pytestmark = pytest.mark.slow


def assert_metrics_plausible(auc, model_name):
    """Check the AUC range. Pre-departure features have little signal, so a high AUC would indicate target leakage."""
    assert 0.56 <= auc <= 0.80 if model_name.endswith("pre") else auc >= 0.88, (
        model_name,
        auc,
    )


def test_scored_lookups(spark, medium_data):
    scored_df = serving.score_lookups(spark, medium_data)

    assert roc_auc(scored_df, "probability_delay_in_pct") >= 0.8
    for pct_col in (name for name in scored_df.columns if name.endswith("_pct")):
        values = {row[0] for row in scored_df.select(pct_col).collect()}
        assert len(values) > 1 and 0 <= min(values) and max(values) <= 100


def test_lookups_scored_by_phase(spark, medium_data):
    in_flight_df = serving.score_lookups_by_phase(spark, medium_data).filter(
        "flight_phase = 'in'"
    )
    labelled_df = in_flight_df.join(
        lookups.lookup_gold_build(spark, medium_data),
        ["lookup_mode", "source_id", "item_no"],
    )
    assert roc_auc(labelled_df, "delay_probability") >= 0.8


def test_served_alternatives(spark, medium_data):
    flights = serving.lookups_to_recommendations(spark, medium_data).collect()

    assert any(row.alternatives for row in flights)
    assert [row.alternatives for row in flights] == [
        brute_force_alternatives(row, flights) for row in flights
    ]
