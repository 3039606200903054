"""Queries that run each corpus operator with production settings on a full table from the input directory."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, crc32, lit, lower, lpad

from blocktime.llm.language_id import LanguageIdentifier
from blocktime.llm.license_scan import LicenseScanner
from blocktime.llm.mixing import Mix
from blocktime.llm.order_minhash import OrderMinHash
from blocktime.llm.packing import pack_documents
from blocktime.llm.quality import QualityClassifier
from blocktime.llm.simhash import SimHash
from blocktime.llm.suffix_tree import SuffixTree
from blocktime.llm.token_store import TokenStore
from blocktime.llm.tokenizing import Vocabulary
from blocktime.llm.topk_search import quantize_vectors, top_k
from blocktime.operators.ranking import numbered
from blocktime.session import get_shared_dir
from blocktime.sources.formats import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
WINDOW_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th vector by inner product, with a quantization step of 1/256."""
    vectors = quantize_vectors(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", scale=256
    )
    return top_k(vectors.filter(col("id") % 50 == 0), vectors, k=5).withColumnRenamed(
        "id", "vec_id"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Order MinHash fingerprint, so texts can be compared without rereading them."""
    return read_table(spark, data_dir, "documents").select(
        "doc_id", OrderMinHash().fingerprint().alias("fingerprint")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest doc_id in its connected component.

    Two documents share an edge if the Hamming distance between their fingerprints is at most 3.
    """
    groups = SimHash(shingle_words=3, max_distance=3).groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store to the shared directory, then fetch each document's offset and checksum by key."""
    store_dir = f"{get_shared_dir(spark)}/blocktime_tokens_{uuid.uuid4().hex}"
    written = TokenStore.write(
        read_table(spark, data_dir, "documents"),
        store_dir,
        Vocabulary.load(TOKENIZER_FILE, 2),
    )
    store = TokenStore.open(written.folder)
    return store.fetch(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and their match positions."""
    scanned = LicenseScanner().scan(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_matches")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    classifier = QualityClassifier.fit(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), classifier.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    return training_pieces(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the weighted source mix samples from each document."""
    report = weighted_mix(read_table(spark, data_dir, "documents")).report()
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree and its unigram root, holding out a seventh."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    tree = SuffixTree.fit(documents.filter(~held_out))
    train_tokens = lit(tree.train_tokens).cast("bigint").alias("train_tokens")
    return tree.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    identifier = LanguageIdentifier.fit(documents.filter(~held_out))
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), identifier.predict().alias("prediction")
    )
    return predictions.select(
        "doc_id",
        "held_out",
        col("prediction.lang").alias("lang_pred"),
        "prediction.score",
    )


def weighted_mix(documents: DataFrame) -> Mix:
    """Plan a corpus-sized mix of at most three epochs, assigning `SOURCE_WEIGHTS` to sources round-robin."""
    sources = numbered(
        documents.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight = lit(list(SOURCE_WEIGHTS))[(col("place") - 1) % len(SOURCE_WEIGHTS)]
    return Mix.plan(
        documents,
        sources.select("source", weight.alias("weight")),
        budget_share=1.0,
        max_epochs=3,
    )


def training_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of `WINDOW_TOKENS`, using id 0 as the end-of-document token."""
    return pack_documents(documents, Vocabulary.load(TOKENIZER_FILE, 0), WINDOW_TOKENS)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the doc_id string modulo `of` equals `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
