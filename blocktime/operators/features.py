"""Flight label and unencoded model features. Training and scoring share these feature lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, isnull
from pyspark.sql.types import StructType

from blocktime.functions.clock import hhmm_to_hour
from blocktime.functions.risk import delay_label
from blocktime.schemas import DATE, DOUBLE, INT, SILVER_FLIGHT, struct_of

NUMERIC_FEATURES = (
    "flight_month",
    "flight_year",
    "day_of_week",
    "week_of_year",
    "day_of_month",
    "quarter",
    "fl_number",
    "crs_elapsed_time",
    "distance",
    "dep_delay",
    "dep_hour",
    "arr_hour",
)
FLAG_FEATURES = ("is_weekend", "is_holiday", "is_near_holiday", "is_holiday_period")
CATEGORY_FEATURES = (
    "airline_name",
    "airline_code",
    "origin_airport_code",
    "destination_airport_code",
    "season",
)
FEATURES = (*NUMERIC_FEATURES, *FLAG_FEATURES, *CATEGORY_FEATURES)

# Only available after gate departure, so pre-departure models must exclude it to avoid data leakage.
IN_FLIGHT_FEATURE = "dep_delay"

_SILVER_TYPES = {
    field.name: field.dataType
    for field in SILVER_FLIGHT
    if field.name not in FLAG_FEATURES
}
FEATURE_ROW = struct_of(
    flight_date=DATE,
    **{name: _SILVER_TYPES.get(name, INT) for name in FEATURES},
    label=DOUBLE,
)

# Schema of the features required for pre-departure scoring.
REQUIRED_FEATURES = StructType(
    [FEATURE_ROW[name] for name in FEATURES if name != IN_FLIGHT_FEATURE]
)


def has_unknown_outcome() -> Column:
    return isnull("arrival_delay") | isnan("arrival_delay")


def has_nan_feature() -> Column:
    return isnan("crs_elapsed_time") | isnan("distance") | isnan("dep_delay")


def feature_rows(silver: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `passthrough_cols`, date, features and label for each silver row. Null numeric features become 0."""
    derived_cols = {
        "dep_hour": hhmm_to_hour(col("crs_dep_time")),
        "arr_hour": hhmm_to_hour(col("crs_arr_time")),
        "label": delay_label("arrival_delay"),
    }
    return silver.withColumns(derived_cols).selectExpr(
        *passthrough_cols,
        "flight_date",
        *(f"coalesce({name}, 0) AS {name}" for name in NUMERIC_FEATURES),
        *(f"int({name}) AS {name}" for name in FLAG_FEATURES),
        *CATEGORY_FEATURES,
        "label",
    )


def labelled_feature_rows(silver: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `feature_rows` for flights usable in training: those with a known outcome and no NaN features."""
    return feature_rows(
        silver.filter(~(has_unknown_outcome() | has_nan_feature())), *passthrough_cols
    )
