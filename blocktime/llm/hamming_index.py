"""Hamming distance search over 64-bit fingerprints using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints that differ in at most d bits differ in at most d // m bits in at least one of their m segments. The
index therefore has one table per segment. Each fingerprint probes the small Hamming ball around its own segment
value, and the resulting candidates are verified against the full distance.

Skewed buckets are split into pages handled by different tasks, so no candidate is ever dropped. Tasks emit a
spanning forest of the verified pairs instead of every pair, which keeps the output linear for dense clusters.
"""

from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from blocktime.errors import UsageError
from blocktime.llm.arrays import (
    bounded_slices,
    list_lengths,
    list_values,
    concat_ranges,
    start_offsets,
)
from blocktime.llm.components import EDGE_SCHEMA, to_star_edges
from blocktime.llm.tasks import Batches, map_batches
from blocktime.operators.joins import Dimension
from blocktime.session import checkpoint

PAGE_SIZE = 512
_COMPARISONS_PER_BATCH = 1 << 19


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int = 2,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return (node, root) edges that cluster the distinct `fingerprint` values by Hamming distance.

    The edges have the same connected components as the graph of all pairs within `max_distance`.

    Buckets are smallest when a segment has about log2(rows) bits, so two segments suit billions of rows. Use
    more segments for distances above 5, where the Hamming balls grow large.
    """
    if segments not in (2, 4, 8) or max_distance < 0:
        raise UsageError(
            "segments must be 2, 4 or 8, and max_distance cannot be negative"
        )
    width = 64 // segments
    # The bucket key is the segment value, with the segment index packed into the higher bits.
    buckets = [
        shiftrightunsigned("fingerprint", segment * width).bitwiseAND(2**width - 1)
        + (segment << width)
        for segment in range(segments)
    ]
    entries = fingerprints.select(
        "fingerprint", explode(array(*buckets)).alias("bucket")
    )
    page_counts = entries.groupBy("bucket").agg(
        ceil(F.count("*") / page_size).alias("pages")
    )
    skewed_buckets = Dimension.of(page_counts.filter("pages > 1"))
    num_pages = coalesce("pages", lit(1))
    index_df = checkpoint(
        skewed_buckets.joined_to(entries, ["bucket"])
        .groupBy("bucket", pmod(xxhash64("fingerprint"), num_pages).alias("page"))
        .agg(collect_list("fingerprint").alias("residents"))
    )

    # Each pair of pages only needs one comparison, so a page probes itself and earlier pages.
    masks = explode(lit(_hamming_ball_masks(width, max_distance // segments)))
    probes = (
        index_df.select(
            col("bucket").alias("home"),
            "page",
            col("residents").alias("visitors"),
            masks.alias("flip"),
        )
        .withColumn("bucket", col("home").bitwiseXOR(col("flip")))
        .filter("bucket < home OR bucket = home AND (page > 0 OR size(visitors) > 1)")
    )
    last_page = when(col("flip") == 0, col("page")).otherwise(num_pages - 1)
    page_probes = skewed_buckets.joined_to(probes, ["bucket"]).select(
        "bucket", explode(sequence(lit(0), last_page)).alias("page"), "visitors"
    )
    candidates = page_probes.join(index_df, ["bucket", "page"]).select(
        "visitors", "residents"
    )
    return map_batches(
        candidates,
        partial(_build_verified_forest, max_distance=max_distance),
        EDGE_SCHEMA,
    )


def _hamming_ball_masks(width: int, radius: int) -> np.ndarray:
    """Return every `width`-bit mask with at most `radius` bits set."""
    bit_combinations = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.int64
    )


def _build_verified_forest(batches: Batches, max_distance: int) -> Batches:
    for batch in batches:
        probes = list_values(batch["visitors"])
        indexed = list_values(batch["residents"])
        page_sizes = list_lengths(batch["residents"])
        probe_counts = list_lengths(batch["visitors"])
        starts = np.repeat(start_offsets(page_sizes), probe_counts)
        counts = np.repeat(page_sizes, probe_counts)
        for chunk in bounded_slices(counts, _COMPARISONS_PER_BATCH):
            left = np.repeat(probes[chunk], counts[chunk])
            right = indexed[concat_ranges(starts[chunk], counts[chunk])]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield to_star_edges(left[is_match], right[is_match])
