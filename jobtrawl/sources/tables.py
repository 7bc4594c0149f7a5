"""Readers for the crawl tables, always with declared schemas.

A table named ``name`` lives at ``{tables_dir}/{name}.parquet`` (a file or a
directory of Parquet files). Readers never infer types: a declared schema
keeps plans stable and lets Catalyst prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from jobtrawl import schemas


class SchemaDriftError(ValueError):
    """A stored table no longer has the declared column types."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    """Type equality that ignores nullability flags."""
    if isinstance(stored, T.ArrayType) and isinstance(declared, T.ArrayType):
        return _same_type(stored.elementType, declared.elementType)
    if isinstance(stored, T.StructType) and isinstance(declared, T.StructType):
        return [f.name for f in stored.fields] == [f.name for f in declared.fields] and all(
            _same_type(a.dataType, b.dataType) for a, b in zip(stored.fields, declared.fields)
        )
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    return stored == declared


def check_stored_schema(spark: SparkSession, path: str, declared: T.StructType,
                        columns: list[str] | None = None) -> None:
    """Fail fast when stored columns are missing or typed differently.

    Reading the Parquet footer is cheap (one file with schema merging off), so
    this check costs a metadata read, not a scan.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    wanted = columns if columns is not None else [f.name for f in declared.fields]
    declared_types = {f.name: f.dataType for f in declared.fields}
    for name in wanted:
        if name not in declared_types:
            raise SchemaDriftError(f"column {name!r} is not part of the declared schema")
        if name not in stored:
            raise SchemaDriftError(f"stored table lacks column {name!r}")
        if not _same_type(stored[name], declared_types[name]):
            raise SchemaDriftError(
                f"column {name!r} is stored as {stored[name].simpleString()}, "
                f"declared {declared_types[name].simpleString()}"
            )


def scan_postings(spark: SparkSession, path: str, columns: list[str] | None = None,
                  check: bool = True) -> DataFrame:
    """Read a postings table with its declared schema and an optional projection."""
    if check:
        check_stored_schema(spark, path, schemas.OPEN_POSITIONS, columns)
    df = spark.read.schema(schemas.OPEN_POSITIONS).parquet(path)
    return df.select(*columns) if columns is not None else df


def read_open_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "open_positions")


def read_stop_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_patterns")
