"""Deterministic sampling and train/test splits based on row values, independent of row order and file layout."""

from collections.abc import Callable, Sequence
from math import log1p, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    rand,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from blocktime.functions.evaluation import prevent_inlining
from blocktime.operators.joins import Dimension
from blocktime.schemas import FLIGHT_KEY
from blocktime.session import observe

SEED = 42
TEST_FRACTION = 0.2
TRAIN, TEST = "train", "test"

DUPLICATES_PER_CHUNK = 10_000

# A downsampled candidate row is expected to appear at least 48 times; the probability of 5 or fewer is about 3e-15.
_SIGHTINGS, _TOO_FEW_SIGHTINGS = 48, 5


def deterministic_uniform(salt: str, seed: int, *columns: Column | str) -> Column:
    """Hash `columns` to a deterministic uniform value in [0, 1). Different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}/{seed}"), *columns), 11) / float(
        2**53
    )


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash of a row's values. Spark's hash skips nulls, so null indicators are hashed too."""
    hash_args = ", ".join(f"isnull(`{name}`), `{name}`" for name in columns)
    return expr(
        f"struct(xxhash64(1, {hash_args}) AS high, xxhash64(2, {hash_args}) AS low)"
    )


def data_split(test_fraction: float = TEST_FRACTION, seed: int = SEED) -> Column:
    """Assign 'train' or 'test' by flight key, so all rows of a flight get the same split in every run."""
    return when(
        deterministic_uniform("split", seed, *FLIGHT_KEY) < test_fraction, TEST
    ).otherwise(TRAIN)


def split_flights(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return each flight with its row count and train/test assignment."""
    flights_df = df.groupBy(*FLIGHT_KEY).agg(count("*").alias("row_count"))
    return flights_df.withColumn("data_split", data_split(test_fraction, seed))


def add_duplicate_index(
    df: DataFrame,
    get_num_partitions: Callable[[int], int] | None = None,
    chunk: int = DUPLICATES_PER_CHUNK,
    fingerprint: Column | None = None,
) -> DataFrame:
    """Add a 0-based `copy_no` to distinguish duplicate rows. Partitioning and order are determined by row values.

    Counting uses fingerprints only, so full rows are shuffled just once. To limit skew, a row with more than `chunk`
    copies is shuffled as one row per chunk, and its chunks are spread across tasks. `get_num_partitions` is called
    with the total row count. A custom `fingerprint` must have the same fields as `row_fingerprint`.
    """
    hashed_df = df.withColumn(
        "_row", row_fingerprint(df.columns) if fingerprint is None else fingerprint
    )
    counts_df, observation = observe(
        hashed_df.groupBy("_row").agg(count("*").alias("_copies")),
        {"rows": F.sum("_copies")},
    )
    skewed_keys = Dimension.of(counts_df.filter(col("_copies") > chunk))
    repartition_args = (
        [get_num_partitions(observation.get["rows"] or 0)] if get_num_partitions else []
    )

    chunks_df = skewed_keys.joined_to(hashed_df, ["_row"], "left_anti").selectExpr(
        "*", "0L AS _first", "1L AS _size"
    )
    if skewed_keys.size_bytes:
        skewed_chunks_df = (
            skewed_keys.joined_to(hashed_df, ["_row"], "inner")
            .dropDuplicates(["_row"])
            .withColumn("_first", expr(f"explode(sequence(0L, _copies - 1, {chunk}L))"))
            .withColumn("_size", expr(f"least({chunk}, _copies - _first)"))
        )
        chunks_df = chunks_df.unionByName(skewed_chunks_df.drop("_copies"))
    # Sorting by a numeric column first gives the same order and avoids nearly all struct comparisons.
    start_index = (
        col("_first")
        + row_number().over(Window.partitionBy("_row.high", "_chunk").orderBy("_size"))
        - 1
    )
    return (
        chunks_df.withColumn("_chunk", struct("_row", "_first"))
        .repartition(*repartition_args, "_chunk")
        .withColumn("_start", start_index)
        .select(
            *df.columns,
            expr("explode(sequence(_start, _start + _size - 1)) AS copy_no"),
        )
    )


def exact_sample(df: DataFrame, sample_size: int, seed: int = SEED) -> DataFrame:
    """Uniformly sample exactly `sample_size` rows without replacement, or return all rows if there are fewer.

    Each copy of a row gets a deterministic random key, and the smallest keys are selected. A geometric skip count,
    derived from the row's values alone, gives the number of copies rejected before the first key falls below the
    threshold. Only rows with more copies than their skip count are candidates, so each row is downsampled before
    any shuffle, at a rate that still detects candidates with near certainty. Shuffle size grows with `sample_size`
    times the logarithm of the input size. A further scan counts and fetches the candidate rows.
    """
    row_count = df.count()
    if row_count <= sample_size:
        return df
    # The probability that fewer than `sample_size` random keys fall below this threshold is less than 1e-20.
    threshold = min(1.0, (sample_size + 10 * sqrt(sample_size) + 50) / row_count)
    skip_count = (
        floor(
            F.log1p(-deterministic_uniform("losers", seed, "_row")) / log1p(-threshold)
        )
        if threshold < 1
        else lit(0)
    )
    hashed_df = df.withColumn("_row", prevent_inlining(row_fingerprint(df.columns)))

    sampled_counts_df = (
        hashed_df.select("_row")
        .filter(rand(seed) * skip_count < _SIGHTINGS)
        .groupBy("_row")
        .count()
    )
    candidate_hashes = Dimension.of(
        sampled_counts_df.filter(
            col("count") > least(skip_count, lit(_TOO_FEW_SIGHTINGS))
        ).select("_row")
    )
    random_key = deterministic_uniform("sample", seed, "_row", "_copy") * when(
        col("_copy") == skip_count, threshold
    ).otherwise(1)
    candidates_df = (
        candidate_hashes.joined_to(hashed_df, ["_row"], "left_semi")
        .groupBy("_row", struct(*df.columns).alias("_values"))
        .agg(count("*").alias("_copies"))
        .filter(col("_copies") > skip_count)
        .withColumn(
            "_first",
            explode(
                sequence(skip_count, col("_copies") - 1, lit(DUPLICATES_PER_CHUNK))
            ),
        )
        .repartition("_row", "_first")
        .withColumn(
            "_copy",
            expr(
                f"explode(sequence(_first, least(_first + {DUPLICATES_PER_CHUNK}, _copies) - 1))"
            ),
        )
        .filter(random_key < threshold)
    )
    return (
        candidates_df.orderBy(random_key, "_row").limit(sample_size).select("_values.*")
    )
