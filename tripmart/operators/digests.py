"""A SHA-256 Merkle tree over the rows of a table, computed in parallel across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_tree_digest(
    df: DataFrame, leaf_digest: Column, path: Sequence[Column], **measures: Column
) -> DataFrame:
    """Return one row with the hex ``digest`` of all leaf digests ordered by ``path``, and the sums of ``measures``.

    Each level groups digests by all but the last path component and hashes each group, so the path must keep those
    groups small. The result depends on the row order given by ``path``, but not on partitioning.
    """
    path_columns = [f"step_{depth}" for depth in range(len(path))]
    aliased_columns = (
        column.alias(name)
        for name, column in (*zip(path_columns, path), *measures.items())
    )
    nodes = df.select(*aliased_columns, F.unhex(leaf_digest).alias("digest"))
    while path_columns:
        children = f"sort_array(collect_list(struct({path_columns.pop()}, digest)))"
        digest = F.expr(
            f"unhex(sha2(array_join(transform({children}, node -> hex(node.digest)), ''), 256)) AS digest"
        )
        nodes = nodes.groupBy(*path_columns).agg(
            digest, *(F.zeroifnull(F.sum(name)).alias(name) for name in measures)
        )
    return nodes.withColumn("digest", F.lower(F.hex("digest")))
