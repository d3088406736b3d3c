"""Tables by catalog name over versioned folders.

A name is a view over the published loads of one version. Replacing the view is a single change in the
catalog, made only after a new version or load is complete and checked, so readers of the name never
see half a table, and a job may replace a table that it reads.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chronodim.sources import versioned as V


def _quoted(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


@dataclass(frozen=True)
class NamedTable:
    """The table ``name`` (``database.table``), its schema and how its files are partitioned."""

    spark: SparkSession
    name: str
    schema: StructType
    partition_by: dict = field(default_factory=dict)

    @property
    def root(self) -> str:
        """The table's versions lie in a folder of its database."""
        database, table = self.name.split(".")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
        return f"{self.spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{table}"

    def read(self) -> DataFrame:
        """The rows that the name shows; none before the first load."""
        if not self.spark.catalog.tableExists(self.name):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.table(self.name)

    def _show(self, version: str) -> DataFrame:
        columns = ", ".join(_quoted(c) for c in self.schema.fieldNames())
        loads = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{path.replace('`', '``')}`"
                                   for path in V.published_loads(self.spark, version))
        self.spark.sql(f"CREATE OR REPLACE VIEW {_quoted(self.name)} AS {loads}")
        return self.read()

    def replace(self, rows: DataFrame, check: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Make ``rows`` the table; if ``check`` raises, the name keeps showing the rows it had."""
        return self._show(V.commit(rows, self.root, self.schema, self.partition_by, check))

    def append(self, rows: DataFrame) -> DataFrame:
        return self._show(V.append(rows, self.root, self.schema, self.partition_by))

    def append_batches(self, rows: DataFrame) -> DataFrame:
        """Append the deliveries that the table does not hold yet."""
        root = self.root
        V.append_batches(rows, root, self.schema)
        return self._show(V.current_path(self.spark, root))
