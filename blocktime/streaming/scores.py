"""Streaming jobs for raw model scores."""

from blocktime.operators.prediction_reports import risk_by_period
from blocktime.operators.predictions import predictions
from blocktime.plans import tables
from blocktime.plans.upsert import MergeOnReadTable
from blocktime.schemas import FLIGHT_KEY, FLIGHT_SCORE
from blocktime.session import clone_session
from blocktime.sources.lake import Lake
from blocktime.streaming.landing import Landing, TableStream

# Each state store partition writes files in every micro-batch, and one row per window needs only a few partitions.
ALERT_STATE_PARTITIONS = 4


def stream_high_risk_alerts(
    lake: Lake, landing: Landing, period: str = "5 minutes"
) -> TableStream:
    """Upsert one alert per time window in which a high-risk flight was scored.

    There is no watermark, so a score counts toward its event-time window however late it arrives. The state is one
    small row per window, so it grows with time rather than with the number of scores.
    """
    # A window's count only increases, so it serves as the alert's version column.
    table = MergeOnReadTable(
        lake,
        tables.HIGH_RISK_ALERTS,
        ["window_start"],
        ["prediction_count"],
        "window_start",
        "year",
    )
    alert_session = clone_session(
        lake.spark, {"spark.sql.shuffle.partitions": str(ALERT_STATE_PARTITIONS)}
    )
    windowed_risk_df = risk_by_period(
        predictions(landing.read(alert_session, FLIGHT_SCORE)), period
    )
    return landing.feed(
        table, "high_risk_alerts", windowed_risk_df, output_mode="update"
    )


def stream_current_predictions(
    lake: Lake, landing: Landing, partition_unit: str = "day"
) -> TableStream:
    """Upsert the latest prediction per flight so dashboards count each flight once. The table is the only state."""
    version_cols = ("prediction_timestamp", "score_id")
    table = MergeOnReadTable(
        lake,
        tables.CURRENT_PREDICTIONS,
        FLIGHT_KEY,
        version_cols,
        "flight_date",
        partition_unit,
    )
    return landing.feed(
        table,
        "current_predictions",
        predictions(landing.read(lake.spark, FLIGHT_SCORE)),
    )
