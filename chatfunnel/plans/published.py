"""Reports as tables: written once, complete when visible, and read back in order."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(report: DataFrame, path: str, order: list[str], partition_by: list[str] | None = None) -> DataFrame:
    """Write ``report`` as a new table at ``path`` and return the table's rows sorted by ``order``.

    An existing table is never replaced, so readers of an earlier run are not
    disturbed: Spark refuses to write where something already lies.
    """
    writer = report.sort(*order).write
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path).select(report.columns).sort(*order)
