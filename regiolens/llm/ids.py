"""Dropping documents by id without shuffling their texts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from regiolens.operators.relational import broadcast_if_small
from regiolens.session import materialize

# Ids and hashes (8 bytes each) are sent to every executor up to this number, and joined by a shuffle beyond it.
BROADCAST_IDS = 4_000_000


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is not in the single column of ``ids``; a null id stays."""
    listed = materialize(ids.distinct(), "dropped_ids")
    return docs.join(broadcast_if_small(listed, BROADCAST_IDS), listed.columns[0], "left_anti").select(docs.columns)
