"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on the rows of a side that we broadcast to every executor.  A
# valence lexicon has a few thousand entries; anything far beyond this bound
# is joined by shuffle instead.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only after checking that it has at most ``max_rows`` rows.

    The check runs a bounded job (it stops counting at ``max_rows + 1``).  A
    larger side is returned unhinted, so Spark plans a shuffle join for it.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def require_columns(df: DataFrame, *names: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; have {df.columns}")
