"""Tests for the corpus query CLI."""

from blocktime.llm.__main__ import main
from blocktime.sources.formats import read_table


def test_command_writes_one_row_per_document(spark, small_data, tmp_path):
    main(["fingerprints", small_data, str(tmp_path / "result")])
    output_df = spark.read.parquet(str(tmp_path / "result"))
    docs_df = read_table(spark, small_data, "documents")

    assert output_df.count() == docs_df.count()
    assert (
        output_df.select("fingerprint").distinct().count()
        == docs_df.select("text").distinct().count()
    )
