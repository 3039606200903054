"""Skew-tolerant many-to-one joins from a fact table to a lookup table with one row per key."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    equal_null,
    expr,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from blocktime.session import checkpoint, observe

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# A key is hot (skewed) if it alone would send this many rows to one task, regardless of its share of the table.
MIN_HOT_KEY_ROWS = 10_000
# Caps the number of broadcast lookup rows. If more keys are skewed, only the most frequent bypass the shuffle.
MAX_SKEWED_KEYS = 10_000
_SAMPLED_ROWS_PER_SKEWED_KEY = 40


class Dimension:
    """A lookup table with one row per key, materialised once, with a size estimate for choosing a join strategy."""

    def __init__(self, rows: DataFrame, size_bytes: int) -> None:
        self.rows = rows
        self.size_bytes = size_bytes

    @classmethod
    def of(cls, rows: DataFrame) -> "Dimension":
        observed_df, observation = observe(rows, {"bytes": estimate_total_bytes()})
        return cls(checkpoint(observed_df), observation.get["bytes"] or 0)

    def joined_to(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        null_safe: bool = False,
    ) -> DataFrame:
        """Join `facts` to this dimension, using a broadcast join if it is small enough and `join_lookup` otherwise."""
        if self.size_bytes <= BROADCAST_LIMIT_BYTES:
            return _join(facts, broadcast(self.rows), keys, how, null_safe)
        return join_lookup(facts, self.rows, keys, how, null_safe)


def estimate_total_bytes() -> Column:
    """Return an aggregate that estimates total size from the rows' JSON length. It tends to overestimate."""
    return F.sum(octet_length(to_json(struct("*"))))


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys with enough rows to overload a task when shuffling by key.

    Counts come from a small sample, which misses a skewed key about once in 5,000 times and may include keys below
    the threshold. Use the hashes only to choose a query plan; correctness must never depend on them.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_SKEWED_KEY / MIN_HOT_KEY_ROWS)
    sample_counts = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("key"))
        .count()
    )
    skewed_keys = sample_counts.filter(
        col("count") >= MIN_HOT_KEY_ROWS * fraction / 2
    ).orderBy(desc("count"), "key")
    return [row.key for row in skewed_keys.limit(MAX_SKEWED_KEYS).collect()]


def has_key_in(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    """Return whether the row's key hash is in `hashes`, as returned by `find_skewed_keys`."""
    keys_sql = ", ".join(f"`{key}`" for key in keys)
    hashes_sql = ", ".join(f"{value}L" for value in hashes)
    return expr(f"xxhash64({keys_sql}) IN ({hashes_sql})") if hashes else lit(False)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join `facts` to a lookup table of any size with one row per key. Key types must match on both sides.

    Rows with skewed keys use a broadcast join against their few lookup rows; all others are shuffled. Unlike
    salting, this also keeps exact duplicates distributed. `hot` may come from running `find_skewed_keys` on
    a DataFrame that is cheaper to compute than `facts`: it affects only the plan, never the result.
    """
    hot = find_skewed_keys(facts, keys) if hot is None else hot
    if not hot:
        return _join(facts, lookup, keys, how, null_safe)
    is_skewed = has_key_in(keys, hot)
    broadcast_joined = _join(
        facts.filter(is_skewed),
        broadcast(lookup.filter(is_skewed)),
        keys,
        how,
        null_safe,
    )
    shuffle_joined = _join(
        facts.filter(~is_skewed), lookup.filter(~is_skewed), keys, how, null_safe
    )
    return shuffle_joined.unionByName(broadcast_joined)


def _join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    if not null_safe:
        return facts.join(lookup, list(keys), how)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = reduce(
        and_, (equal_null(key, alias) for key, alias in key_aliases.items())
    )
    return facts.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
