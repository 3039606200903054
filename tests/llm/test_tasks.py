"""Test the Arrow batches passed to vectorized code in a Spark task."""

import pyarrow as pa

from blocktime.llm.tasks import map_batches


def test_map_batches_limits_batch_bytes_for_long_texts(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})
            for batch in batches
        )

    texts_df = spark.range(0, 2000, 1, 1).selectExpr(
        "rpad(string(id), 10000, 'x') AS text"
    )
    batch_stats = map_batches(
        texts_df, measure_batches, "rows bigint, size bigint"
    ).collect()

    assert sum(batch.rows for batch in batch_stats) == 2000
    assert max(batch.size for batch in batch_stats) < 4 << 20
