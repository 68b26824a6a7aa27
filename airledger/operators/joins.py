"""Joins against a side that is usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airledger.session import stage


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left", materialize: bool = False) -> DataFrame:
    """Join ``big`` with ``small`` and let the planner choose how.

    It broadcasts ``small`` if its size in bytes, as known from its files or
    measured by adaptive execution while the query runs, is below the session's
    limit, and shuffles otherwise. So a side that grows is never broadcast on the
    word of an earlier check.

    With ``materialize``, ``small`` is first written to the shared checkpoint
    folder: worth it when it is an aggregate over large data, whose size is known
    only once it is computed.
    """
    return big.join(stage(small, "small-side") if materialize else small, on, how)
