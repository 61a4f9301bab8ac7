"""Mine hard negatives from embeddings by threshold joins in the manner of L2AP.

A search asks for all rows whose inner product with an anchor reaches a threshold.
Rows are indexed dimension by dimension, strongest first, and a row leaves the index
as soon as the norm of its remaining dimensions can no longer reach the threshold by
itself.  Partial products are summed over the index; what the remaining norms cannot
lift to the threshold is dropped, and only the rest is multiplied out.

Thresholds start high.  Anchors whose windows a search does not fill are searched
again with a lower one, until every window is full or holds all there is.

Anchors are taken in blocks of bounded size.  Rows stay where they are: each task
goes through its own and reports no more than the wanted number per window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import run_folder

POSITIVES = 5
NEGATIVES = 3
# A negative's score as a share of the positive's, in per cent.
LOW, HIGH = 50, 95
# First threshold for positives, as a share of the anchor's squared norm, and its factor from search to search.
FIRST_SHARE, LOWER_BY, SEARCHES = 0.4, 0.5, 3
ANCHORS_PER_BLOCK = 16_384
SCALE = 256
# Dimensions that enter the index together, and anchors that are scored together.
STEP = 8
TOGETHER = 256


def vectors(column: pa.ChunkedArray | pa.Array, dimensions: int) -> np.ndarray:
    """Rows of whole numbers: each component times SCALE, rounded down; short vectors end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), dimensions))
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    of = np.repeat(np.arange(len(column)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[of[place < dimensions], place[place < dimensions]] = values[place < dimensions]
    return out


def reaching(anchors: np.ndarray, least: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor, row, score) of all pairs whose inner product is at least the anchor's threshold ``least``."""
    order = np.argsort(-np.square(anchors).sum(0), kind="stable")
    queries, rows = anchors[:, order], rows[:, order]
    edges = [*range(0, rows.shape[1], STEP), rows.shape[1]]
    rest = np.sqrt(np.stack([np.square(rows[:, e:]).sum(1) for e in edges], 1))
    rest_of_query = np.sqrt(np.stack([np.square(queries[:, e:]).sum(1) for e in edges], 1))
    # Groups of dimensions that a row needs in the index; beyond them it cannot reach any threshold alone.
    needed = (rest * rest_of_query.max(0) * (1 + 1e-9) >= least.min()).sum(1)
    place = np.argsort(-needed, kind="stable")
    rows, rest, needed = rows[place], rest[place], np.minimum(needed[place], len(edges) - 1)
    held = [int((needed > k).sum()) for k in range(len(edges) - 1)]
    left = rest[np.arange(len(rows)), needed]
    for at in range(0, len(queries), TOGETHER):
        some, low = queries[at:at + TOGETHER], least[at:at + TOGETHER, None]
        partial = np.zeros((len(some), len(rows)))
        for k, n in enumerate(held):
            partial[:, :n] += some[:, edges[k]:edges[k + 1]] @ rows[:n, edges[k]:edges[k + 1]].T
        # Scores are whole numbers, so half a point covers what rounding takes.
        bound = partial + rest_of_query[at:at + TOGETHER, needed] * left + 0.5
        near = np.flatnonzero((bound >= low).any(0))
        scores = some @ rows[near].T
        of, row = np.nonzero(scores >= low)
        yield of + at, place[near[row]], scores[of, row]


@dataclass
class Anchors:
    """A block of anchors, and for each the score windows that are still to be filled."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    low: np.ndarray   # anchors x windows
    high: np.ndarray

    def only(self, chosen: np.ndarray) -> Anchors:
        return Anchors(*(getattr(self, f)[chosen] for f in ("ids", "labels", "points", "low", "high")))


def highest(groups: np.ndarray, ids: np.ndarray, scores: np.ndarray, wanted: int) -> np.ndarray:
    """Places of the ``wanted`` highest scores of each group, ties by smaller id."""
    order = np.lexsort((ids, -scores, groups))
    groups = groups[order]
    return order[np.arange(len(groups)) - np.searchsorted(groups, groups) < wanted]


def search(rows: DataFrame, anchors: Anchors, least: np.ndarray, same: bool, wanted: int) -> DataFrame:
    """(anchor_id, place, vec_id, score, rank): the best rows in window ``place`` of each anchor.

    ``least`` is each anchor's threshold.  ``same`` tells whether rows must share the
    anchor's label or must not.
    """
    windows = anchors.low.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        for batch in batches:
            ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
            for of, row, score in reaching(anchors.points, least, vectors(batch["vector"], anchors.points.shape[1])):
                fits = ((anchors.labels[of] == labels[row]) == same) & (anchors.ids[of] != ids[row])
                of, row, score = of[fits], row[fits], score[fits]
                for w in range(windows):
                    inside = (score >= anchors.low[of, w]) & (score <= anchors.high[of, w])
                    found = of[inside] * windows + w, ids[row[inside]], score[inside]
                    chosen = highest(*found, wanted)
                    kept = [np.append(a, b[chosen]) for a, b in zip(kept, found, strict=True)]
            chosen = highest(*kept, wanted)
            kept = [x[chosen] for x in kept]
        yield pa.record_batch([pa.array(anchors.ids[kept[0] // windows]), pa.array(kept[0] % windows),
                               pa.array(kept[1]), pa.array(kept[2].astype(np.int64))],
                              names=["anchor_id", "place", "vec_id", "score"])

    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return rows.mapInArrow(run, "anchor_id long, place long, vec_id long, score long").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= wanted)


def fill(rows: DataFrame, anchors: Anchors, thresholds: list[np.ndarray], same: bool, wanted: int, path: str) -> pa.Table:
    """Search with falling thresholds until all windows are full; stores them in ``path`` and returns them.

    A window that is not full after the last threshold holds all there is.  The
    returned table is bounded by the block of anchors.
    """
    window, spark = Window.partitionBy("anchor_id", "place"), rows.sparkSession
    found = []
    for turn, least in enumerate(thresholds, 1):
        waiting = np.flatnonzero((anchors.low <= anchors.high).any(1))
        if len(waiting):
            part = f"{path}/block={anchors.ids[0]}/search={turn}"
            best = search(rows, anchors.only(waiting), least[waiting], same, wanted)
            if turn < len(thresholds):
                best = best.withColumn("n", F.max("rank").over(window)).where(F.col("n") == wanted).drop("n")
            best.write.parquet(part)
            found.append(spark.read.schema(best.schema).parquet(part).toArrow())
            at = np.searchsorted(anchors.ids, found[-1]["anchor_id"].to_numpy()), found[-1]["place"].to_numpy()
            anchors.low[at], anchors.high[at] = np.inf, -np.inf
    return pa.concat_tables(found) if found else pa.table({"anchor_id": []})


def anchor_block(table: pa.Table, dimensions: int) -> Anchors:
    ids, first = np.unique(table["vec_id"].to_numpy(), return_index=True)
    low = np.full((len(ids), 1), -np.inf)
    return Anchors(ids, table["label"].to_numpy()[first], vectors(table["vector"], dimensions)[first], low, -low)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """For each anchor and positive: the highest-scoring rows of other labels that score clearly less.

    ``rows`` has vec_id, label and vector; a row with a null in any of them, or with a
    null or non-finite component, takes no part.  Scores are inner products of whole
    numbers (each component times SCALE, rounded down), exact below 2 ** 53; shorter
    vectors end in zeros.  An anchor's positives are the ``positives`` best rows of its
    label; its negatives score from LOW to HIGH per cent of the positive.  Ties go to the
    smaller vec_id.  Windows with fewer rows than wanted return what they hold.  vec_id
    should be unique: an anchor that is repeated is searched once.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    spark = rows.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector", is_anchor.alias("is_anchor"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    n, dimensions = rows.agg(F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    path = run_folder(spark, "hard-negatives")
    blocks = -(-n // ANCHORS_PER_BLOCK)
    some = False
    for b in range(blocks):
        chosen = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b
        table = rows.where(F.col("is_anchor") & chosen).select("vec_id", "label", "vector").toArrow()
        if not len(table):
            continue
        anchors = anchor_block(table, dimensions)
        norms = np.square(anchors.points).sum(1)
        shares = [FIRST_SHARE * LOWER_BY ** k for k in range(SEARCHES - 1)]
        found = fill(rows, anchors, [*(norms * s for s in shares), np.full(len(norms), -np.inf)], True, positives,
                     f"{path}/positives")
        if not len(found):
            continue
        # One window of scores for each positive.
        at = np.searchsorted(anchors.ids, found["anchor_id"].to_numpy()), found["rank"].to_numpy() - 1
        anchors.low, anchors.high = (np.full((len(norms), positives), x) for x in (np.inf, -np.inf))
        score = found["score"].to_numpy()
        anchors.low[at], anchors.high[at] = -(-LOW * score // 100), HIGH * score // 100
        wide = anchors.low <= anchors.high
        lowest = np.where(wide, anchors.low, np.inf).min(1)
        first = np.where(wide, anchors.high, np.inf).min(1) * (1 - (1 - LOW / HIGH) / 2)
        fill(rows, anchors, [first, lowest], False, negatives, f"{path}/negatives")
        some |= bool(wide.any())
    if not some:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    positive = spark.read.parquet(f"{path}/positives").select(
        "anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"))
    negative = spark.read.parquet(f"{path}/negatives").select(
        "anchor_id", "place", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return negative.join(positive, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
