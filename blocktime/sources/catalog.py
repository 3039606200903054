"""Spark catalog entries for Parquet directories. The tables are external, so dropping one deletes no data."""

from collections.abc import Sequence

from pyspark.sql.types import StructType

from blocktime.errors import SchemaMismatchError
from blocktime.schemas import column_types
from blocktime.sources.files import Location


class CatalogEntry:
    """An external table that exposes a directory to SQL as `<database>.<directory name>`."""

    def __init__(self, database: str, folder: Location) -> None:
        self.name = f"`{database}`.`{folder.name}`"
        self._database = database
        self._folder = folder
        self._spark = folder.spark

    def exists(self) -> bool:
        """Return whether the table is registered for this directory, based on the URI in the table comment."""
        catalog = self._spark.catalog
        return (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).description == self._folder.uri
        )

    def ensure(self, schema: StructType, partition_by: Sequence[str]) -> bool:
        """Create the database and table if needed, replacing a stale entry. Return whether the table was created."""
        if self.exists() and column_types(
            self._spark.table(self.name).schema
        ) == column_types(schema):
            return False
        self.drop()
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self._database}` LOCATION {_quote_sql_string(self._folder.parent.uri)}"
        )
        uri = self._folder.uri
        if partition_by:
            columns_ddl = ", ".join(
                f"`{name}` {data_type}"
                for name, data_type in column_types(schema).items()
            )
            self._spark.sql(
                f"CREATE TABLE {self.name} ({columns_ddl}) USING parquet PARTITIONED BY ({', '.join(partition_by)}) "
                f"LOCATION {_quote_sql_string(uri)} COMMENT {_quote_sql_string(uri)}"
            )
        else:
            # Unlike SQL DDL, the catalog API supports vector columns.
            self._spark.catalog.createTable(
                self.name, uri, "parquet", schema, description=uri
            )
        return True

    def add_partitions(self, partition_dirs: Sequence[Location]) -> None:
        """Register Hive-style ('column=value') partition directories, or refresh the table if none are given."""
        partitions = []
        for folder in partition_dirs:
            pairs = (
                part.split("=")
                for part in folder.uri.removeprefix(f"{self._folder.uri}/").split("/")
            )
            partitions.append(
                f"PARTITION ({', '.join(f'{column} = {_quote_sql_string(value)}' for column, value in pairs)})"
            )
        if partitions:
            self._spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(partitions)}"
            )
        else:
            self._spark.catalog.refreshTable(self.name)

    def drop(self) -> None:
        catalog = self._spark.catalog
        if catalog.tableExists(self.name):
            if catalog.getTable(self.name).tableType != "EXTERNAL":
                raise SchemaMismatchError(
                    f"{self.name} belongs to the catalog; dropping it would delete its data"
                )
            self._spark.sql(f"DROP TABLE IF EXISTS {self.name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
