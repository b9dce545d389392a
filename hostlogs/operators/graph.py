"""Source-to-source structure induced by shared users.

Both jobs start from distinct (source, username) pairs, the edges of the
bipartite user-source graph. A user contributes at most one edge per source,
so even the busiest user is a bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlogs.operators.users import user_pairs
from hostlogs.runtime import write_and_reload


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """Connected components of an undirected graph given as two columns of edge ends.

    Each round hangs every node's larger neighbours under its smallest one and
    then every node under its smallest parent. Stars grow and paths halve, so a
    chain of n nodes takes about log n rounds; rounds repeat until every node
    hangs directly under the smallest node of its component. Edges are written
    to the shared folder after each round, and only the answer to "is it
    finished" reaches the driver: joins are shuffled, never broadcast. Edges with
    a null end are ignored.

    Returns (node, component), one row per node of an edge; the component is
    named by its smallest node.
    """
    a, b = (F.col(c) for c in edges.columns)
    nodes = edges.select(F.explode(F.array(a, b)).alias("node")).filter("node IS NOT NULL").distinct()
    tree = write_and_reload(
        edges.filter(a != b).select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).distinct(), job
    )
    while True:
        # A finished forest has one parent per child and no parent that is itself a child.
        roles = F.array(*(F.struct(F.col(end).alias("node"), F.lit(up).alias("up")) for end, up in (("child", 1), ("parent", 0))))
        seen = tree.select(F.inline(roles)).groupBy("node").agg(F.sum("up").alias("n_parents"), F.min("up").alias("leaf"))
        if seen.filter("n_parents > 1 OR n_parents = 1 AND leaf = 0").isEmpty():
            break
        ends = tree.unionByName(tree.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
        ends = ends.toDF("node", "other")
        smallest = ends.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        hung = ends.filter("other > node").join(smallest.hint("merge"), "node").select(F.col("other").alias("node"), "low").distinct()
        lowest = hung.groupBy("node").agg(F.min("low").alias("parent"))
        moved = hung.join(lowest.hint("merge"), "node").filter("low != parent").select(F.col("low").alias("child"), "parent")
        tree = write_and_reload(lowest.toDF("child", "parent").unionByName(moved).distinct(), job)
    return nodes.join(tree.hint("merge"), nodes["node"] == tree["child"], "left").select(
        "node", F.coalesce("parent", "node").alias("component")
    )


def source_components(sessions: DataFrame) -> DataFrame:
    """Connected components of sources linked by shared users.

    Every source of a user is linked with the smallest one, which connects the
    same sources as all their pairs would.

    Returns (source, component, n_sources, n_users); the component is named by
    its smallest source label.
    """
    pairs = write_and_reload(user_pairs(sessions), "user-sources")
    hub = pairs.groupBy("username").agg(F.min("source").alias("hub"))
    links = pairs.join(hub, "username").select("source", "hub").distinct()
    labels = write_and_reload(connected_components(links), "source-components").withColumnRenamed("node", "source")
    sizes = (
        pairs.join(labels, "source")
        .groupBy("component")
        .agg(F.countDistinct("source").alias("n_sources"), F.countDistinct("username").alias("n_users"))
    )
    return labels.join(sizes, "component").select("source", "component", "n_sources", "n_users")


def _pair_counter(max_cells: int = 4_000_000):
    """Build the per-partition pair counter; nested so it ships to workers by value."""

    def _pair_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Shared-user counts per source pair for the users of one partition.

        Rows arrive sorted by user, so a user's edges are contiguous; the last
        user of a batch is carried into the next batch. For each block of users the
        local incidence matrix M (users x sources) gives M^T M, whose off-diagonal
        entries are the shared-user counts; they are summed over blocks and only
        pairs with a count are emitted.
        """
        totals: dict[tuple[str, str], int] = {}
        carry = None

        def add_block(block: pd.DataFrame) -> None:
            if block.empty:
                return
            users, user_idx = np.unique(block["username"].to_numpy(dtype=object), return_inverse=True)
            sources, source_idx = np.unique(block["source"].to_numpy(dtype=object), return_inverse=True)
            if len(sources) < 2:
                return
            shared = np.zeros((len(sources), len(sources)), dtype=np.int64)
            # Multiply in slices of users so the dense slice stays near max_cells entries.
            step = max(1, max_cells // len(sources))
            for lo in range(0, len(users), step):
                rows = (user_idx >= lo) & (user_idx < lo + step)
                incidence = np.zeros((min(step, len(users) - lo), len(sources)), dtype=np.float32)
                incidence[user_idx[rows] - lo, source_idx[rows]] = 1.0
                shared += (incidence.T @ incidence).astype(np.int64)
            a, b = np.nonzero(np.triu(shared, k=1))
            for i, j in zip(a, b):
                key = (sources[i], sources[j])
                totals[key] = totals.get(key, 0) + int(shared[i, j])

        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last_user = pdf["username"].iloc[-1]
            tail = pdf["username"] == last_user
            carry = pdf[tail]
            add_block(pdf[~tail])
        if carry is not None:
            add_block(carry)
        if totals:
            keys = list(totals)
            yield pd.DataFrame(
                {
                    "source_a": [k[0] for k in keys],
                    "source_b": [k[1] for k in keys],
                    "n_shared": np.array([totals[k] for k in keys], dtype=np.int64),
                }
            )

    return _pair_counts


def source_pair_overlap(sessions: DataFrame, block_partitions: int | None = None) -> DataFrame:
    """Users shared by every pair of sources: (source_a, source_b, n_shared), source_a < source_b.

    Edges are hash-partitioned by user and sorted, each task multiplies its
    users' incidence block (vectorised), and the per-task pair counts are
    summed. No per-user list of source pairs is ever materialised as rows;
    each task emits at most one row per source pair it saw.
    """
    spark = sessions.sparkSession
    n = block_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = user_pairs(sessions).repartition(n, "username").sortWithinPartitions("username", "source")
    schema = T.StructType(
        [
            T.StructField("source_a", T.StringType(), False),
            T.StructField("source_b", T.StringType(), False),
            T.StructField("n_shared", T.LongType(), False),
        ]
    )
    partial = edges.mapInPandas(_pair_counter(), schema)
    return partial.groupBy("source_a", "source_b").agg(F.sum("n_shared").alias("n_shared"))
