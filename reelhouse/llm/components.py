"""Connected components of a graph held in a DataFrame, by repeated contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import materialize, new_work_dir


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (long columns ``a, b``); root is the component's smallest node.

    Each step hooks every node to its smallest neighbour and rewrites the edges
    between the hooks, until no edge is left. Minima combine before the shuffle,
    and joins read written tables, so that a node with very many edges can be
    split over tasks. Null ends and self-loops are ignored; no edges, no rows.
    """
    folder = new_work_dir(edges.sparkSession, "components")
    pairs = edges.where("a < b").select("a", "b").union(edges.where("a > b").select("b", "a"))
    pairs = materialize(pairs.distinct(), f"{folder}/pairs0")
    hooks = []
    while not pairs.isEmpty():
        step = len(hooks)
        both = pairs.select(F.col("a").alias("node"), F.col("a").alias("hook")).union(pairs.select("b", "a"))
        hooks.append(materialize(both.groupBy("node").agg(F.min("hook").alias("hook")), f"{folder}/hooks{step}"))
        left = hooks[-1].select(F.col("node").alias("a"), F.col("hook").alias("x"))
        right = hooks[-1].select(F.col("node").alias("b"), F.col("hook").alias("y"))
        moved = pairs.join(left, "a").join(right, "b").where("x <> y")
        moved = moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        pairs = materialize(moved, f"{folder}/pairs{step + 1}")
    if not hooks:
        return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = hooks[-1].withColumnRenamed("hook", "root")
    for step in range(len(hooks) - 2, -1, -1):
        above = roots.select(F.col("node").alias("hook"), "root")
        roots = hooks[step].join(above, "hook", "left").select("node", F.coalesce("root", "hook").alias("root"))
        roots = materialize(roots, f"{folder}/roots{step}")
    return roots


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes in memory, the smallest node of its component; ``a, b`` are the edges' ends."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new
