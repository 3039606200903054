"""Pipeline that transforms raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir` is the directory
of the input tables. All but the last return rows of `docs` with their columns unchanged. Nulls, duplicates and extra
columns are handled as documented by each operator in `blocktime.llm`, and empty input produces empty output.
"""

import uuid
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from blocktime.llm.language_id import LanguageIdentifier
from blocktime.llm.quality import QualityClassifier
from blocktime.llm.queries import training_pieces, weighted_mix
from blocktime.llm.simhash import SimHash
from blocktime.session import build_session, get_shared_dir
from blocktime.sources.formats import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.5 by a quality classifier trained on `labels`. Without labels, none are dropped."""
    return QualityClassifier.fit(docs, read_table(spark, sf_dir, "labels")).keep_good(
        docs, min_score=0.5
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters and, if `lang` has labels, those that match none of the labeled languages."""
    return LanguageIdentifier.fit(docs).keep_identified(docs, min_score=0.15)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest doc_id in each cluster of exact and near duplicates."""
    return SimHash(shingle_words=3, max_distance=3).deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight. A document sampled twice yields two identical rows."""
    return weighted_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs, its sequence and its offset in that sequence."""
    return training_pieces(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table.

    Each result is written as Parquet to `<folder>/<stage>` and read back, so losing an executor never recomputes an
    earlier stage. `folder` defaults to a new path under the session's shared directory; nothing is overwritten.
    """
    folder = folder or f"{get_shared_dir(spark)}/blocktime_corpus_{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{folder}/{name}")
    return docs


def main() -> None:
    parser = ArgumentParser(description="Filter, deduplicate, mix and pack a corpus.")
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder that receives the result of every stage"
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output)


if __name__ == "__main__":
    main()
