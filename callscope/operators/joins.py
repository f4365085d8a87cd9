"""Joins used inside operators: null-safe keys and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", broadcast: bool = False
) -> DataFrame:
    """Equi-join on ``keys`` where null matches null, keeping one copy of each key.

    With ``broadcast`` the right side is broadcast; pass it only for a side
    whose size has been checked (see ``checked_small``).
    """
    if not keys:
        raise ValueError("join_on_keys needs at least one key")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    if broadcast:
        r = F.broadcast(r)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("inner", "left", "left_outer", "leftouter"):
        return out.drop(*[f"_r_{k}" for k in keys])
    return out.select(*[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys],
                      *[c for c in out.columns if c not in keys and not c.startswith("_r_")])


def checked_small(df: DataFrame, max_rows: int = 200_000) -> tuple[DataFrame, bool]:
    """Materialise a per-group table and tell whether it is small enough to broadcast.

    The table is written to the shared folder (cutting its lineage, so it
    is computed once) and counted. At most ``max_rows`` rows
    it should be broadcast; beyond that the join falls back to a shuffle
    join, with adaptive execution splitting skewed keys. Use it for
    per-group statistics joined back to every row, where a shuffle join on a
    hot group key would send a third of the rows to one task.
    """
    from callscope.session import materialise

    cp = materialise(df, "small_table")
    return cp, cp.count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """``checked_small`` for joins written with ``DataFrame.join``: the hinted table, or the table as is."""
    cp, small = checked_small(df, max_rows)
    return F.broadcast(cp) if small else cp
