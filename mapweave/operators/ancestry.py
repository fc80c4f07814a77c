"""Resolve parent links to the root of a hierarchy of any depth."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, struct

from mapweave.operators.balance import lookup_join
from mapweave.operators.summaries import stack
from mapweave.storage import materialize


def resolve_ancestry(nodes: DataFrame, separator: str = " > ") -> DataFrame:
    """Return each node's ``status``, ``top_id``, ``depth`` and ``path``, given ``id``, ``parent`` and ``name``.

    The status is ``rooted`` if the ancestor chain ends at a null parent, ``broken`` if it references a missing
    parent, and ``cycle``, with the other columns null, if it never terminates.

    Uses pointer jumping: each iteration appends the next ancestor's known chain, doubling the distance covered.
    Each iteration resolves at least one remaining finite chain, so chains left when progress stops are cycles.
    """
    chains = nodes.selectExpr(
        "id",
        "IF(parent IS NULL, 'rooted', NULL) AS status",
        "id AS top_id",
        "0 AS depth",
        "coalesce(name, '') AS path",
        "parent",
    )
    resolved, prev_unresolved_count = [], None
    while True:
        ancestors = stack(*resolved, chains).select(
            col("id").alias("parent"), struct("*").alias("above")
        )
        resolved.append(chains.where("status IS NOT NULL"))
        extended = lookup_join(
            chains.where("status IS NULL"), ancestors, "parent", "left"
        ).select(
            "id",
            expr("IF(above IS NULL, 'broken', above.status) AS status"),
            expr("coalesce(above.top_id, top_id) AS top_id"),
            expr("depth + coalesce(above.depth + 1, 0) AS depth"),
            concat_ws(separator, "above.path", "path").alias("path"),
            "above.parent",
        )
        chains = materialize(extended, "chains")
        unresolved_count = chains.where("status IS NULL").count()
        if unresolved_count in (0, prev_unresolved_count):
            cycles = chains.where("status IS NULL").selectExpr(
                "id", "'cycle' AS status"
            )
            return stack(*resolved, chains.where("status IS NOT NULL"), cycles).drop(
                "parent"
            )
        prev_unresolved_count = unresolved_count
