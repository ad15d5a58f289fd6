"""Joining figures per group back to the rows of the groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloop.session import ensure_checkpoint_dir

BROADCAST_GROUPS = 100_000


def join_groups(rows: DataFrame, groups: DataFrame, by: list[str], how: str = "inner", nulls_match: bool = False) -> DataFrame:
    """``rows`` with the columns of ``groups``, which has one row per value of ``by``.

    The groups are stored and counted first. Up to ``BROADCAST_GROUPS`` of them go to every task, so the rows stay
    where they are, however many share one key. More are joined by key, and adaptive execution splits hot keys.
    With ``nulls_match``, null keys equal each other.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    groups = groups.checkpoint()
    if groups.count() <= BROADCAST_GROUPS:
        groups = F.broadcast(groups)
    if not nulls_match:
        return rows.join(groups, by, how)
    named = groups.withColumnsRenamed({key: f"_of_{key}" for key in by})
    same = [F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in by]
    return rows.join(named, same, how).drop(*(f"_of_{key}" for key in by))
