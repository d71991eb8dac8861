"""The property catalogue: which project names can be mentioned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import has_content


def active_projects(projects: DataFrame, tenant_id: int | None) -> DataFrame:
    """Active, undeleted catalogue entries with a non-blank name, name kept as stored.

    ``tenant_id=None`` keeps every tenant's entries.
    """
    out = projects.filter((F.col("status") == F.lit(1)) & F.col("deleted_at").isNull()
                          & has_content(F.col("name")))
    if tenant_id is not None:
        out = out.filter(F.col("tenant_id") == F.lit(tenant_id))
    return out.select("project_id", "tenant_id", "name")
