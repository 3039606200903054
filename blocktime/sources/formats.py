"""Read sources and write exports, inferring the format from the file extension."""

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from blocktime.errors import MissingSourceError, UsageError
from blocktime.sources.files import Location

FORMAT_BY_SUFFIX = {
    ".csv": "csv",
    ".json": "json",
    ".parquet": "parquet",
    ".txt": "text",
}
STORED_TABLE = "table"

# Standard CSV: quotes inside a quoted field are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def infer_source_format(path: str) -> str:
    """Return 'csv', 'json', 'parquet' or 'text' based on the file extension, defaulting to `STORED_TABLE`."""
    return FORMAT_BY_SUFFIX.get(PurePosixPath(path).suffix.lower(), STORED_TABLE)


def require_source(spark: SparkSession, path: str) -> None:
    """Raise `MissingSourceError` if the path or glob pattern matches nothing."""
    if not Location(spark, path).matches():
        raise MissingSourceError(f"Source not found: {path}")


def read_source(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    infer_schema: bool = False,
    multiline_csv: bool = False,
    table_format: str = "parquet",
) -> DataFrame:
    """Load a file or directory, inferring the format from its extension.

    CSV (with a header) and JSON Lines require either `schema` or `infer_schema`, which costs an extra
    scan. Parquet and stored tables provide their own schema; text yields a single `value` column.
    `multiline_csv` allows line breaks in quoted fields, but makes files non-splittable.
    `table_format` can be any table format whose connector is on Spark's classpath.
    """
    require_source(spark, path)
    source_format = infer_source_format(path)
    reader = spark.read.format(
        table_format if source_format == STORED_TABLE else source_format
    )
    if source_format == "csv":
        reader = reader.options(
            header=True,
            inferSchema=infer_schema,
            multiLine=multiline_csv,
            **CSV_DIALECT,
        )
    if source_format in ("csv", "json") and not infer_schema:
        if schema is None:
            raise UsageError(f"Give a schema for {path}, or ask for one to be inferred")
        reader = reader.schema(schema).option("mode", "FAILFAST")
    return reader.load(path)


def write_source(
    df: DataFrame, path: str, table_format: str = "parquet", compressed: bool = False
) -> None:
    """Export `df` to a new directory that `read_source` can load. Text output has one JSON object per line.

    `compressed` gzips CSV, JSON and text output, producing one non-splittable file per partition.
    """
    output_format = infer_source_format(path)
    if output_format == "text":
        df = df.select(to_json(struct("*")))
    writer = df.write.format(
        table_format if output_format == STORED_TABLE else output_format
    )
    if output_format == "csv":
        writer = writer.options(header=True, **CSV_DIALECT)
    if compressed and output_format in ("csv", "json", "text"):
        writer = writer.option("compression", "gzip")
    writer.save(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table at `<data_dir>/<name>.parquet`."""
    return read_source(spark, f"{data_dir}/{name}.parquet")


def get_source_version(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a source file is added, removed or rewritten. Reads only metadata."""
    require_source(spark, path)
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_count, digest = files_df.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{path} ({file_count} files, digest {digest})"
