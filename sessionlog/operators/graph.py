"""Connected components of documents linked through sessions.

Two documents are linked when both are opened in one session. Building every
pair of documents per session would be quadratic in the busiest session, so
the graph stays bipartite (session - document edges) and labels propagate
through it: each session takes the smallest label among its documents, each
document the smallest label among its sessions, and then every label jumps to
its own label's label (pointer jumping), which shortens long chains in few
rounds. Labels only decrease and are always documents of the same component,
so at the fixed point every document carries the smallest id of its
component. Each round is a few aggregates and joins; its result is
checkpointed so lineage stays short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def document_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Component label per document.

    ``edges`` has ``session`` and ``document_id`` columns. Returns
    ``document_id, component``, where component is the smallest document id
    of its component (by code point). Raises if not converged within
    ``max_rounds``.
    """
    edges = edges.select("session", "document_id").distinct().checkpoint()
    labels = edges.select("document_id").distinct().select("document_id", F.col("document_id").alias("label"))
    labels = labels.checkpoint()
    for _ in range(max_rounds):
        session_min = (
            edges.join(labels, on="document_id")
            .groupBy("session")
            .agg(F.min("label").alias("_s"))
        )
        candidate = edges.join(session_min, on="session").groupBy("document_id").agg(F.min("_s").alias("_c"))
        hooked = labels.join(candidate, on="document_id", how="left").select(
            "document_id", F.least("label", F.coalesce("_c", "label")).alias("label")
        )
        target = hooked.select(F.col("document_id").alias("label"), F.col("label").alias("_ll"))
        jumped = hooked.join(target, on="label", how="left").select(
            "document_id", F.least("label", F.coalesce("_ll", "label")).alias("label")
        ).checkpoint()
        changed = (
            jumped.join(labels.withColumnRenamed("label", "_old"), on="document_id")
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels.select("document_id", F.col("label").alias("component"))
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")
