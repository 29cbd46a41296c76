"""Seeded, partitioning-independent ordering keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_key(id_col: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Lower-case hex md5 of '<seed>:<id>'.

    Unlike rand(seed), the key depends only on the row's id, so a seeded sample or shuffle
    is the same whatever the partitioning, the row order or the number of executors.
    """
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
