"""Near-duplicate vectors by an exact metric range join.

Pivots part the unit vectors: each belongs to the cell of its nearest pivot. If
two vectors are within a radius, each is at most that radius beyond the border
between their cells, by the triangle inequality. So every vector also visits the
cells whose border is that near, and each cell finds its own vectors' neighbours
without the others. Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.groups import block_pairs, components, smallest_linked
from fleetlens.llm.storage import saved

PIVOTS = 16
BLOCK = 4096  # vectors in half of what a task compares
SLACK = 1e-6  # beyond rounding errors of the distances


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Equally long vectors of finite numbers, scaled to length 1 in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cells(classes: DataFrame, pivots: int, radius: float) -> DataFrame:
    """Each vector in its own cell (``home``) and in those near whose border it is."""
    rows = classes.orderBy(F.xxhash64("first_id"), "first_id").limit(pivots).select("size", "embedding").collect()
    centres = {size: np.array([r.embedding for r in rows if r.size == size]) for size in {r.size for r in rows}}
    centres = {s: c / np.linalg.norm(c, axis=1, keepdims=True) for s, c in centres.items()}

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                if size in centres:
                    centre = centres[size]
                    near = unit_vectors(part.column("embedding")) @ centre.T
                    home = near.argmax(1)
                    apart = np.linalg.norm(centre[:, None] - centre[None], axis=2)
                    beyond = near[np.arange(len(part)), home][:, None] - near
                    row, cell = np.nonzero(beyond <= radius * apart[home] + SLACK)
                else:
                    row, cell, home = np.arange(len(part)), np.zeros(len(part), int), np.zeros(len(part), int)
                chosen = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*chosen.columns, pa.array(cell.astype(np.int32)), pa.array(cell == home[row])],
                    [*chosen.schema.names, "cell", "home"])

    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema)
    return classes.mapInArrow(deal, f"{kind}, cell int, home boolean")


def link_vectors(vectors: DataFrame, least_cosine: float, pivots: int = PIVOTS, block: int = BLOCK) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least_cosine``.

    ``vectors`` has ``vec_id, embedding, label``. Returns for each row ``vec_id,
    n_links`` (other vectors linked directly), ``component_id`` (the smallest id
    that links reach) and ``kept`` (whether that is its own). Null or zero vectors,
    those with null or non-finite components, of another length or without a label
    or id link with nothing. Repeated rows of one id count once.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    usable = vectors.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    classes = saved(
        usable.distinct().groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"),
                                                            F.count("*").alias("times"))
        .withColumn("size", F.size("embedding")), "vector-classes")
    group = ["label", "size", "cell"]
    cells = _cells(classes, pivots, float(np.sqrt(2 - 2 * least_cosine)))
    dealt = block_pairs(cells.withColumn("one", F.lit(1)), group, "first_id", "one", block)

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("first_id")
        ids, times, home = (table.column(k).to_numpy() for k in ("first_id", "times", "home"))
        side, apart = table.column("block").to_numpy(), table.column("low")[0] != table.column("high")[0]
        vectors = unit_vectors(table.column("embedding").combine_chunks())
        left, right, links = [], [], np.zeros(len(ids), np.int64)
        for start in range(0, len(ids), 512):
            stop = min(start + 512, len(ids))
            near = vectors[start:stop] @ vectors.T >= least_cosine
            near[np.arange(stop - start), np.arange(start, stop)] = False
            near &= home[start:stop, None] | home[None]
            if apart:
                near &= side[start:stop, None] != side[None]
            links[start:stop] = near @ times
            a, b = np.nonzero(near)
            left.append(a + start)
            right.append(b)
        root = smallest_linked(len(ids), np.concatenate(left), np.concatenate(right))
        some = links > 0
        return pa.table({"first_id": ids[some], "root": ids[root][some], "links": np.where(home, links, 0)[some]})

    found = saved(dealt.groupBy(*group, "low", "high").applyInArrow(
        compare, "first_id bigint, root bigint, links bigint"), "vector-links")
    linked = (classes.join(found.groupBy("first_id").agg(F.sum("links").alias("links")), "first_id", "left")
              .join(components(found.selectExpr("first_id as a", "root as b"))
                    .withColumnRenamed("node", "first_id"), "first_id", "left")
              .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"),
                      F.coalesce("component", "first_id").alias("component_id")))
    return (vectors.join(linked, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
