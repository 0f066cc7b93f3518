"""Session catalog: layer tables queryable by name, stored query results."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check(name: str) -> str:
    """Catalog names must be plain identifiers: no hyphens, quotes or dots."""
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def create_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_check(schema)}{loc}")


def materialize_query(spark: SparkSession, schema: str, table: str, query: DataFrame | str,
                      drop_on_create: bool = False, location: str | None = None) -> str:
    """Store a query's result as ``schema.table``; returns the qualified name.

    The schema is created if missing. An existing table is left as it is
    unless ``drop_on_create``, in which case it is replaced by the new rows
    in one write.
    ``query`` is a DataFrame or SQL text.
    """
    create_schema(spark, schema, location)
    name = f"{_check(schema)}.{_check(table)}"
    if not drop_on_create and spark.catalog.tableExists(name):
        return name
    df = spark.sql(query) if isinstance(query, str) else query
    df.write.format("parquet").mode("overwrite" if drop_on_create else "errorifexists").saveAsTable(name)
    return name


def register_table(spark: SparkSession, schema: str, table: str, path: str,
                   partitioned: bool = False, schema_location: str | None = None) -> str:
    """Register the Parquet layer at ``path`` as the external table ``schema.table``.

    An earlier registration under the name is replaced (an external table's
    files are never touched). Partitioned layers get their partition
    folders discovered, so the table never reads as empty.
    """
    create_schema(spark, schema, schema_location)
    name = f"{_check(schema)}.{_check(table)}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return name
