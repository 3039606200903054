"""Test recommendations on handcrafted markets. The SQL tests check random markets against an all-pairs join."""

from datetime import timedelta

import pytest

from blocktime.operators.alternatives import recommend
from blocktime.operators.predictions import predictions
from blocktime.schemas import FLIGHT_SCORE
from tests.builders import NOON, make_df, score


def alternatives(spark, scores, **options) -> dict[int, list[int]]:
    """Map each original flight number to its alternative flight numbers, ordered best first."""
    predictions_df = predictions(
        make_df(spark, FLIGHT_SCORE, scores), carried=("score_id", "crs_dep_time")
    )
    alternatives_by_flight = {}
    for row in (
        recommend(predictions_df, **options).orderBy("recommendation_rank").collect()
    ):
        alternatives_by_flight.setdefault(row.original_flight, []).append(
            row.alternative_flight
        )
    return alternatives_by_flight


def test_keeps_top_five_and_breaks_ties_by_airline_and_flight_number(spark):
    tied_scores = [
        score(3, 0.2, airline_code="ZZ"),
        *(score(number, 0.2) for number in (7, 5, 6)),
    ]
    market = [score(1, 0.9), score(2, 0.6), *tied_scores, score(8, 0.1)]
    assert alternatives(spark, market) == {1: [8, 5, 6, 7, 3]}


def test_alternative_must_reduce_risk_by_more_than_ten_points(spark):
    assert alternatives(spark, [score(1, 0.78), score(2, 0.68), score(3, 0.6799)]) == {
        1: [3]
    }


def test_lower_risk_level_ranks_first_when_percentages_tie(spark):
    assert alternatives(spark, [score(1, 0.9), score(2, 0.5), score(3, 0.49998)]) == {
        1: [3, 2]
    }


def test_uses_only_latest_score_per_flight_within_same_batch(spark):
    rescored = [score(2, 0.1), score(3, 0.65, fl_number=2)]
    other_batch = score(4, 0.1, prediction_timestamp=NOON + timedelta(seconds=1))
    assert (
        alternatives(spark, [score(1, 0.7), *rescored, other_batch, score(5, None)])
        == {}
    )


def test_time_window_filter_applies_before_ranking(spark):
    low_risk_outside_window = [
        score(number, 0.1, crs_dep_time=1501) for number in range(10, 17)
    ]
    nearby = [
        score(2, 0.6, crs_dep_time=900),
        score(3, 0.5, crs_dep_time=1500),
        score(4, 0.1, crs_dep_time=1260),
    ]
    assert alternatives(
        spark, [score(1, 0.9), *nearby, *low_risk_outside_window], within_minutes=180
    ) == {1: [3, 2]}


@pytest.mark.parametrize("within_minutes", [None, 180])
def test_every_high_risk_flight_in_large_market_gets_alternatives(
    spark, within_minutes
):
    large_market = [
        score(number, 0.9 if number >= 10_000 else 0.2) for number in range(22_000)
    ]
    small_market = [
        score(30_000, 0.9, origin_airport_code="CCC"),
        score(30_001, 0.1, origin_airport_code="CCC"),
    ]

    expected = {number: [0, 1, 2, 3, 4] for number in range(10_000, 22_000)} | {
        30_000: [30_001]
    }
    assert (
        alternatives(spark, large_market + small_market, within_minutes=within_minutes)
        == expected
    )
