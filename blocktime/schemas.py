"""Schemas and key columns for the source datasets and the silver layer."""

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


FLIGHT_KEY = ("airline_code", "fl_number", "flight_date")
ROUTE_KEY = ("origin_airport_code", "destination_airport_code")
LEG_KEY = (*FLIGHT_KEY, "origin_airport_code")

# The columns of an on-time performance record, in file order.
FLIGHT_RECORD = struct_of(
    fl_date=STRING,
    airline=STRING,
    airline_dot=STRING,
    airline_code=STRING,
    dot_code=INT,
    fl_number=BIGINT,
    origin=STRING,
    origin_city=STRING,
    dest=STRING,
    dest_city=STRING,
    crs_dep_time=INT,
    dep_time=DOUBLE,
    dep_delay=DOUBLE,
    taxi_out=DOUBLE,
    wheels_off=DOUBLE,
    wheels_on=DOUBLE,
    taxi_in=DOUBLE,
    crs_arr_time=INT,
    arr_time=DOUBLE,
    arr_delay=DOUBLE,
    cancelled=DOUBLE,
    cancellation_code=STRING,
    diverted=DOUBLE,
    crs_elapsed_time=DOUBLE,
    elapsed_time=DOUBLE,
    air_time=DOUBLE,
    distance=DOUBLE,
    delay_due_carrier=DOUBLE,
    delay_due_weather=DOUBLE,
    delay_due_nas=DOUBLE,
    delay_due_security=DOUBLE,
    delay_due_late_aircraft=DOUBLE,
)

DELIVERY_LINE = struct_of(
    line_id=BIGINT,
    file_name=STRING,
    line_no=INT,
    arrived_at=TIMESTAMP,
    line_text=STRING,
)

API_RESPONSE = struct_of(
    response_id=BIGINT,
    fetched_at=TIMESTAMP,
    filter_airline=STRING,
    filter_origin=STRING,
    filter_dest=STRING,
    body=STRING,
)

LOOKUP_REQUEST = struct_of(
    request_id=BIGINT,
    requested_at=TIMESTAMP,
    lookup_mode=STRING,
    flight_iata=STRING,
    airline_iata=STRING,
    flight_date=STRING,
    origin_airport=STRING,
    dest_airport=STRING,
    dep_time=STRING,
    arr_time=STRING,
    dep_delay=STRING,
    response_id=BIGINT,
)

FLIGHT_SCORE = struct_of(
    score_id=BIGINT,
    prediction_timestamp=TIMESTAMP,
    airline_name=STRING,
    airline_code=STRING,
    fl_number=BIGINT,
    origin_airport_code=STRING,
    destination_airport_code=STRING,
    flight_date=DATE,
    crs_dep_time=INT,
    dep_delay=DOUBLE,
    arrival_delay=DOUBLE,
    prob_rf_pre=DOUBLE,
    prob_gbt_pre=DOUBLE,
    prob_rf_in=DOUBLE,
    prob_gbt_in=DOUBLE,
)

TRAINING_RUN = struct_of(
    run_id=BIGINT,
    parent_run_id=BIGINT,
    run_name=STRING,
    model=STRING,
    model_version=BIGINT,
    status=STRING,
    started_at=TIMESTAMP,
)

RUN_LOG_ENTRY = struct_of(
    entry_id=BIGINT,
    run_id=BIGINT,
    logged_at=TIMESTAMP,
    kind=STRING,
    name=STRING,
    setting_value=STRING,
    metric_value=DOUBLE,
)

SILVER_FLIGHT = struct_of(
    airline_name=STRING,
    airline_code=STRING,
    fl_number=BIGINT,
    origin_airport_code=STRING,
    destination_airport_code=STRING,
    flight_date=DATE,
    flight_month=INT,
    flight_year=INT,
    crs_dep_time=INT,
    crs_arr_time=INT,
    crs_elapsed_time=DOUBLE,
    dep_delay=DOUBLE,
    arrival_delay=DOUBLE,
    distance=DOUBLE,
    day_of_week=INT,
    week_of_year=INT,
    day_of_month=INT,
    quarter=INT,
    season=STRING,
    is_weekend=BOOLEAN,
    is_holiday=BOOLEAN,
    is_near_holiday=BOOLEAN,
    is_holiday_period=BOOLEAN,
)


def is_integral_type(data_type: DataType) -> bool:
    return isinstance(data_type, (ByteType, ShortType, IntegerType, LongType))


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, (FloatType, DoubleType))


def numeric_columns(schema: StructType) -> list[str]:
    """Return the names of the integral and floating-point columns."""
    return [
        field.name
        for field in schema
        if is_integral_type(field.dataType) or is_floating(field.dataType)
    ]


def column_types(schema: StructType) -> dict[str, str]:
    """Map column names to type strings, for comparing schemas regardless of column order and nullability."""
    return {field.name: field.dataType.simpleString() for field in schema}
