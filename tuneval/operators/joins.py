"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_run_table(df: DataFrame) -> DataFrame:
    """Broadcast a table with at most one row per run (or per run and metric, or per dataset).

    Such tables are derived from the fixed runs, metric_defs and chat_templates tables, so
    their size is bounded by those tables' row counts, not by the growing fact tables. The
    planner cannot see that bound for a derived aggregate; broadcasting it explicitly keeps
    the large side from being shuffled on run_id, a key one run may dominate.
    """
    return F.broadcast(df)
