"""Sets of document ids as one side of a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.session import materialize

#: Up to so many ids, 8 MB, go to every executor; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def stored_ids(ids: DataFrame) -> DataFrame:
    """The distinct values of a frame's only column, written once and sent to every executor if they are few enough."""
    ids = materialize(ids.distinct(), "document-ids")
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among ``ids``; documents without an id stay."""
    return docs.join(stored_ids(ids.select("doc_id")), "doc_id", "left_anti").select(docs.columns)
