"""Parse delivered CSV files of flight records line by line, so a malformed line does not affect other records."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_csv,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructField, StructType

from blocktime.functions.evaluation import prevent_inlining
from blocktime.functions.text import full_match_or_null
from blocktime.schemas import FLIGHT_RECORD, STRING
from blocktime.session import clone_session
from blocktime.sources.formats import CSV_DIALECT, require_source

STATUSES = GOOD, BAD, SKIPPED = "good", "bad", "skipped"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_PARTITION_ROW_MASK = 2**33 - 1

_TEXT_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|)'
_NUMBER_PATTERN = r"[-+0-9.eE]*+|NaN|-?Inf(?:inity)?"
_NUMBER_FIELD_PATTERN = f'(?:{_NUMBER_PATTERN}|"(?:{_NUMBER_PATTERN})")'
_CORRUPT_RECORD_COLUMN = "_unreadable"


class ParsedLines(NamedTuple):
    """Typed records (`good`) and the raw text of malformed lines (`bad`). Both retain any extra input columns."""

    good: DataFrame
    bad: DataFrame

    @classmethod
    def of(cls, classified_df: DataFrame) -> "ParsedLines":
        """Split the output of `classify_lines` by status. Materialize or cache it first if both parts are used."""
        good_df, bad_df = (
            classified_df.filter(col("status") == status).drop("status")
            for status in (GOOD, BAD)
        )
        return cls(good_df.drop("line_text"), bad_df.drop(*FLIGHT_RECORD.names))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at `path` into one row per line, with `file_name`, `is_header` and `line_text`.

    The first line of a file is always its header; Spark's CSV reader would skip a blank one and use a data row
    instead. Each file split gets its own partition here, so the header is the first row of the split at offset 0.
    """
    require_source(spark, path)
    session = clone_session(spark, {})
    lines_df = session.read.text(path, recursiveFileLookup=True)
    default_num_partitions = max(1, lines_df.rdd.getNumPartitions())
    session.conf.set(
        "spark.sql.files.openCostInBytes",
        session.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    session.conf.unset("spark.sql.files.maxPartitionNum")
    is_first_in_partition = (
        monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK) == 0
    )
    is_header = is_first_in_partition & (col("_metadata.file_block_start") == 0)
    flagged_df = lines_df.select(
        "_metadata.file_name",
        is_header.alias("is_header"),
        col("value").alias("line_text"),
    )
    # Restore the default partition count so that small input files do not produce small output files.
    return flagged_df.coalesce(default_num_partitions)


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each `line_text` once into a `status` and the record's columns. Only bad lines retain their raw text.

    Headers (identified by `is_header` or `line_no`) and null or empty lines are skipped. Any other line is good if
    it has one field per column and each field is empty or valid for its type.
    """
    is_header = (
        col("is_header") if "is_header" in lines_df.columns else col("line_no") == 1
    )
    is_good = isnotnull("record") & isnull(f"record.{_CORRUPT_RECORD_COLUMN}")
    status = when(
        ~is_header & (col("line_text") != ""), when(is_good, GOOD).otherwise(BAD)
    ).otherwise(SKIPPED)
    return (
        _with_parsed_record(lines_df)
        .withColumns(
            {"status": status, "line_text": when(status == BAD, col("line_text"))}
        )
        .select("*", "record.*")
        .drop("is_header", "record", _CORRUPT_RECORD_COLUMN)
    )


def parse_lines(lines_df: DataFrame) -> ParsedLines:
    """Parse lines into good and bad records without caching, for jobs that use only one of the two."""
    return ParsedLines.of(classify_lines(lines_df))


def status_counts() -> dict[str, Column]:
    """Return aggregates that count classified lines: `good_lines`, `bad_lines` and `skipped_lines`."""
    return {f"{status}_lines": count_if(col("status") == status) for status in STATUSES}


def audit_lines(lines_df: DataFrame) -> DataFrame:
    """Count the good, bad and skipped lines in each delivered file."""
    metrics = {
        "arrived_at": F.max("arrived_at"),
        "line_count": count("*"),
        **status_counts(),
    }
    return (
        classify_lines(lines_df)
        .groupBy("file_name")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )


def _with_parsed_record(lines_df: DataFrame) -> DataFrame:
    """Add a `record` struct column parsed from `line_text`.

    Spark's CSV parser is lenient: it reads '12d' as 12.0 and accepts unterminated quotes. Lines are therefore
    validated with a regex first, leaving the parser to detect malformed or out-of-range numbers.
    """
    patterns = (
        _TEXT_FIELD_PATTERN if field.dataType == STRING else _NUMBER_FIELD_PATTERN
        for field in FLIGHT_RECORD
    )
    parse_schema = StructType(
        [*FLIGHT_RECORD, StructField(_CORRUPT_RECORD_COLUMN, STRING)]
    )
    options = {**CSV_DIALECT, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    record = from_csv(
        full_match_or_null("line_text", ",".join(patterns)),
        parse_schema.toDDL(),
        options,
    )
    return lines_df.withColumn("record", prevent_inlining(record))
