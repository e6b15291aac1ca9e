"""Near-duplicate vectors by tiled comparison in order of principal components.

Vectors are turned so that their leading dimensions hold most of the variance,
sorted by the first one and cut into tiles. Two tiles are compared only if their
first dimensions come close enough, and only dimension by dimension: what the
remaining ones can add at most is known from the vectors' remaining lengths, so
a pair of tiles ends once no pair of vectors can reach the similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.components import components, local_components
from reelhouse.llm.groups import whole_groups
from reelhouse.session import materialize, new_work_dir, ship_package

TILE = 4096  # vectors are sent to other tiles, so larger ones mean less shuffling
BLOCK = 1024  # two tiles are compared block by block, which bounds a task's memory
STEP = 16


def rows_of(column: pa.Array) -> np.ndarray:
    """Vectors of one length, stored as lists, as a matrix in double precision."""
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of vector, its principal axes; all rows count, and tasks send sums only."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                x = rows_of(batch.column("vector").filter(pa.array(sizes == size)))
                x /= np.linalg.norm(x, axis=1)[:, None]
                sums[size] = sums.get(size, 0) + x.T @ x
        for size, total in sums.items():
            cell = np.arange(size * size)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cell), size, np.int32)), pa.array(cell), pa.array(total.ravel())], ["size", "cell", "value"])

    found = vectors.select("size", "vector").mapInArrow(products, "size int, cell long, value double")
    table = found.groupBy("size", "cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")
    return {int(size): np.linalg.eigh(part["value"].to_numpy().reshape(size, size))[1][:, ::-1] for size, part in table.groupby("size")}


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have a cosine of ``least`` at least."""
    a, b = (x / np.linalg.norm(x, axis=1)[:, None] for x in (a, b))
    turned = [x @ axes for x in (a, b)]
    rest = [np.sqrt(np.cumsum(x[:, ::-1] ** 2, axis=1)[:, ::-1]) for x in turned]
    product = np.zeros((len(a), len(b)))
    for begin in range(0, a.shape[1], STEP):
        if begin and not (product + np.outer(rest[0][:, begin], rest[1][:, begin]) >= least - 1e-9).any():
            return np.zeros(product.shape, bool)
        product += turned[0][:, begin : begin + STEP] @ turned[1][:, begin : begin + STEP].T
    close = product >= least
    i, j = np.nonzero(np.abs(product - least) < 1e-9)  # decided by the vectors as they came
    close[i, j] = np.einsum("ij,ij->i", a[i], b[j]) >= least
    return close


def near_vectors(table: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``table``.

    ``table`` needs ``vec_id`` (unique long), ``embedding`` (numbers) and ``label``;
    other columns are ignored. Vectors link when their labels are equal and their
    cosine is ``least`` or more. A null label, and vectors that are null, empty, zero
    or hold null or non-finite components, link with nothing. Vectors of different
    lengths don't link. ``component_id`` is the smallest ``vec_id`` reachable by links.
    """
    spark = table.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "near-vectors")
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = table.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), "label", F.col("embedding").alias("vector"))
    good = rows.where(F.col("label").isNotNull() & F.coalesce(fine, F.lit(False))).withColumn("size", F.size("vector"))
    kinds = good.groupBy("label", "size", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    kinds = materialize(kinds, f"{folder}/kinds")
    axes = principal_axes(kinds)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.zeros(batch.num_rows)
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                x = rows_of(batch.column("vector").filter(pa.array(sizes == size)))
                place[sizes == size] = (x @ axes[size][:, 0]) / np.linalg.norm(x, axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], [*batch.schema.names, "place"])

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, filled, last = TaskContext.get().partitionId() << 32, 0, None
        for batch in batches:
            tiles = []
            for key in zip(batch.column("label").to_pylist(), batch.column("size").to_pylist(), strict=True):
                if last is not None and (key != last or filled == TILE):
                    number, filled = number + 1, 0
                last, filled = key, filled + 1
                tiles.append(number)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tiles, pa.int64())], [*batch.schema.names, "tile"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in whole_groups(batches, ["i", "j"]):
            of_i = pair.column("tile").to_numpy() == pair.column("i")[0].as_py()
            ids, copies = (pair.column(c).to_numpy() for c in ("first_id", "copies"))
            x = rows_of(pair.column("vector"))
            own = pair.column("i")[0] == pair.column("j")[0]
            lefts, rights = (np.split(rows, range(BLOCK, len(rows), BLOCK)) for rows in (np.flatnonzero(of_i), np.flatnonzero(of_i if own else ~of_i)))
            for p, left in enumerate(lefts):
                for q, right in enumerate(rights[p if own else 0 :]):
                    close = close_pairs(x[left], x[right], axes[x.shape[1]], least)
                    if not close.any():
                        continue
                    links = np.zeros(len(ids), np.int64)
                    if own and q == 0:
                        np.fill_diagonal(close, False)
                    else:
                        links[right] = copies[left] @ close
                    links[left] = close @ copies[right]
                    a, b = np.nonzero(close)
                    root = local_components(len(ids), left[a], right[b])
                    some = links > 0
                    yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[root[some]]), pa.array(links[some])], ["a", "b", "links"])

    kind = kinds.schema["label"].dataType.simpleString()
    item = kinds.schema["vector"].dataType.simpleString()
    columns = f"label {kind}, size int, vector {item}, first_id long, copies long, place double"
    placed = materialize(kinds.mapInArrow(lead, columns), f"{folder}/placed")
    tiles = placed.repartitionByRange("label", "size", "place", "first_id").sortWithinPartitions("label", "size", "place", "first_id")
    tiles = materialize(tiles.mapInArrow(tile, f"{columns}, tile long"), f"{folder}/tiles")
    heads = tiles.groupBy("tile").agg(F.first("label").alias("label"), F.first("size").alias("size"), F.min("place").alias("low"), F.max("place").alias("high"))
    heads = materialize(heads, f"{folder}/heads")
    i, j = heads.select("label", "size", F.col("tile").alias("i"), F.col("high").alias("end")), heads.select("label", "size", F.col("tile").alias("j"), F.col("low").alias("begin"))
    reach = float(np.sqrt(max(2 - 2 * least, 0))) + 1e-9  # unit vectors this similar are no further apart
    pairs = i.join(j, ["label", "size"]).where((F.col("i") <= F.col("j")) & (F.col("begin") - F.col("end") <= reach)).select("i", "j")
    pairs = pairs.select("i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("tile"))
    work = tiles.select("tile", "place", "first_id", "copies", "vector").join(materialize(pairs, f"{folder}/pairs"), "tile")
    found = work.repartition("i", "j").sortWithinPartitions("i", "j", "place").mapInArrow(compare, "a long, b long, links long")
    found = materialize(found, f"{folder}/links")

    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    classes = components(found.select("a", "b")).withColumnRenamed("node", "a")
    kinds = kinds.join(links, kinds.first_id == links.a, "left").drop("a").join(classes, kinds.first_id == classes.a, "left").drop("a")
    kinds = kinds.select("label", "vector", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "first_id").alias("component_id"))
    kinds = materialize(kinds.where("n_links > 0"), f"{folder}/classes")
    alone = rows.join(kinds, ["label", "vector"], "left")
    component = F.coalesce("component_id", "vec_id")
    return alone.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
