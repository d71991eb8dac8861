"""Typed readers for the CRM tables.

A table is read from ``<base_dir>/<name>.parquet`` (a file or a folder of part
files). The reader checks the file's own schema for every required column
before anything runs, then casts to the declared type, so a report never
silently counts nulls for a column that was renamed upstream.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import OPTIONAL_COLUMNS, TABLE_SCHEMAS


class MissingColumnsError(ValueError):
    """Raised when an input lacks a column that the reports need."""


def conform(df: DataFrame, schema: T.StructType, name: str = "input",
            optional: set[str] | None = None) -> DataFrame:
    """Select and cast ``df`` to ``schema``; reject it if a required column is missing.

    Extra columns are ignored. A numeric phone or id is cast, so that a phone
    stored as a number becomes its decimal text.
    """
    optional = optional or set()
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields
               if f.name.lower() not in present and f.name not in optional]
    if missing:
        raise MissingColumnsError(f"{name}: missing required column(s) {missing}; "
                                  f"found {sorted(df.columns)}")
    cols = []
    source_types = {f.name.lower(): f.dataType for f in df.schema.fields}
    for f in schema.fields:
        if f.name.lower() not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        src = F.col(present[f.name.lower()])
        src_type = source_types[f.name.lower()]
        if src_type == f.dataType:
            cols.append(src.alias(f.name))
        elif isinstance(f.dataType, T.StringType) and isinstance(
                src_type, (T.FloatType, T.DoubleType)):
            # A phone kept as a floating number: print its integral value, not 5.9E10.
            cols.append(F.when(src == F.floor(src), src.cast("decimal(38,0)").cast("string"))
                        .otherwise(src.cast("string")).alias(f.name))
        else:
            cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(cols)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one CRM table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    raw = spark.read.parquet(table_path(base_dir, name))
    return conform(raw, schema, name, OPTIONAL_COLUMNS.get(name))


@dataclass
class Tables:
    """Lazily read CRM tables of one data set; each table is read at most once."""

    spark: SparkSession
    base_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]


def load_tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)
