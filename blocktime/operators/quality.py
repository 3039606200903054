"""Data quality checks: schema and header validation, missing value profiling and load reconciliation."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    inline,
    isnull,
    lit,
    lower,
    nullif,
    pmod,
    sort_array,
    split,
    struct,
    transform,
    trim,
)
from pyspark.sql.types import DataType, StructType

from blocktime.functions.evaluation import prevent_inlining
from blocktime.functions.numbers import nan_to_null
from blocktime.operators.sampling import row_fingerprint
from blocktime.schemas import BOOLEAN, STRING, is_floating, is_integral_type
from blocktime.session import checkpoint

OK = "ok"
MISSING = "missing"
EXTRA = "extra"
MISMATCH = "mismatch"
DIGEST_BUCKETS = 1024


def are_types_compatible(left: DataType, right: DataType) -> bool:
    """Return whether the types are equal, both integral or boolean, or both floating-point."""
    data_types = (left, right)
    both_integral = all(
        is_integral_type(data_type) or data_type == BOOLEAN for data_type in data_types
    )
    return left == right or both_integral or all(map(is_floating, data_types))


def compare_schemas(actual: StructType, expected: StructType) -> dict[str, str]:
    """Return the status of each column in either schema, keyed by lowercase name. Column order is ignored."""
    actual_types = {field.name.lower(): field.dataType for field in actual}
    statuses = {}
    for field in expected:
        name = field.name.lower()
        if name not in actual_types:
            statuses[name] = MISSING
        else:
            statuses[name] = (
                OK
                if are_types_compatible(actual_types[name], field.dataType)
                else MISMATCH
            )
    return statuses | {name: EXTRA for name in actual_types if name not in statuses}


def find_schema_errors(actual: StructType, expected: StructType) -> dict[str, str]:
    """Return the columns that are missing or have an incompatible type. Extra columns are harmless and allowed."""
    return {
        name: status
        for name, status in compare_schemas(actual, expected).items()
        if status not in (OK, EXTRA)
    }


def check_headers(lines: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Validate each input file's header against the expected columns, ignoring case, surrounding spaces and order."""
    raw_names = split(lower(coalesce("line_text", lit(""))), ",")
    header_names = array_distinct(
        array_remove(transform(raw_names, lambda name: trim(name)), "")
    )
    expected_names = lit([name.lower() for name in expected])
    missing_names = array_except(expected_names, "names")
    return (
        lines.filter(col("line_no") == 1)
        .withColumn("names", header_names)
        .select(
            "line_id",
            "file_name",
            array_size("names").alias("column_count"),
            array_join(sort_array(missing_names), ",").alias("missing_columns"),
            array_join(sort_array(array_except("names", expected_names)), ",").alias(
                "extra_columns"
            ),
            (array_size(missing_names) == 0).alias("passed"),
        )
    )


def missing_counts(schema: StructType) -> dict[str, Column]:
    """Return an aggregate expression per column that counts its null and NaN values."""
    return {
        field.name: count_if(
            isnull(
                nan_to_null(field.name) if is_floating(field.dataType) else field.name
            )
        )
        for field in schema
    }


def missing_value_profile(df: DataFrame) -> DataFrame:
    """Count the null and NaN values in every column in a single scan."""
    count_exprs = []
    for field in df.schema:
        nan_count = (
            f"count_if(isnan(`{field.name}`))" if is_floating(field.dataType) else "0L"
        )
        count_exprs += [
            lit(field.name),
            expr(f"struct(count(`{field.name}`) AS filled, {nan_count} AS nans)"),
        ]
    return (
        df.agg(count("*").alias("row_count"), create_map(*count_exprs).alias("columns"))
        .select("row_count", explode("columns").alias("column_name", "counts"))
        .selectExpr(
            "column_name",
            "row_count",
            "row_count - counts.filled AS null_count",
            "counts.nans AS nan_count",
        )
        .withColumn(
            "missing_pct", expr("try_divide(100 * (null_count + nan_count), row_count)")
        )
    )


def compare_loads(
    source_df: DataFrame, loads: Mapping[str, DataFrame], sum_cols: Mapping[str, Column]
) -> DataFrame:
    """Reconcile each named load against the source.

    Returns one row per `load` with `row_count`, the totals of `sum_cols`, and `differing_rows`: the number of source
    rows missing from the load, including duplicates. Empty strings are treated as null because CSV cannot
    distinguish them.

    Each dataset is scanned once to compute per-bucket checksums of its row fingerprints. Only the fingerprints in
    mismatched buckets are then read again, shuffled and compared individually.
    """
    empty_to_null = {
        field.name: nullif(field.name, lit(""))
        for field in source_df.schema
        if field.dataType == STRING
    }
    measures = {"row_count": lit(1), **sum_cols}
    fingerprint = prevent_inlining(row_fingerprint(source_df.columns))
    columns = [
        fingerprint.alias("row"),
        *(value.alias(name) for name, value in measures.items()),
    ]
    tagged_dfs = [
        df.withColumns(empty_to_null).select(lit(side).alias("side"), *columns)
        for side, df in enumerate([source_df, *loads.values()])
    ]
    bucketed_df = reduce(DataFrame.union, tagged_dfs).withColumn(
        "bucket", pmod("row.high", lit(DIGEST_BUCKETS))
    )
    # Sum the fingerprints in 32-bit parts to avoid overflow.
    hash_sums = [
        f"sum(shiftright(shiftleft(row.{half}, {bits}), 32))"
        for half in ("high", "low")
        for bits in (0, 32)
    ]
    digest = expr(f"array(count(*), {', '.join(hash_sums)}) AS digest")
    digests_df = checkpoint(
        bucketed_df.groupBy("side", "bucket").agg(
            digest, *(F.sum(name).alias(name) for name in measures)
        )
    )
    digests_match = (count("*") == len(tagged_dfs)) & (
        F.min("digest") == F.max("digest")
    )
    mismatched_buckets = [
        row.bucket
        for row in digests_df.groupBy("bucket")
        .agg(digests_match.alias("agree"))
        .filter("NOT agree")
        .collect()
    ]

    occurrence_counts = [
        count_if(col("side") == side).alias(f"copies_{side}")
        for side in range(len(tagged_dfs))
    ]
    missing_row_counts = [
        expr(
            f"coalesce(sum(greatest(copies_0 - copies_{side}, 0)), 0) AS lacking_{side}"
        )
        for side in range(1, len(tagged_dfs))
    ]
    candidates_df = (
        bucketed_df.filter(col("bucket").isin(mismatched_buckets))
        if mismatched_buckets
        else bucketed_df.limit(0)
    )
    differences_df = (
        candidates_df.groupBy("row.high", "row.low")
        .agg(*occurrence_counts)
        .agg(*missing_row_counts)
    )
    measure_sums = [
        expr(f"coalesce(sum(if(side = {side}, {name}, 0)), 0) AS {name}_{side}")
        for side in range(1, len(tagged_dfs))
        for name in measures
    ]
    load_summaries = [
        struct(
            lit(load_name).alias("load"),
            *(col(f"{name}_{side}").alias(name) for name in measures),
            col(f"lacking_{side}").alias("differing_rows"),
        )
        for side, load_name in enumerate(loads, start=1)
    ]
    return (
        digests_df.agg(*measure_sums)
        .crossJoin(differences_df)
        .select(inline(array(*load_summaries)))
    )
