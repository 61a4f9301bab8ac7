"""Group documents by SimHash fingerprints, with pigeonring filtering.

A fingerprint has 64 bits, cut into a ring of segments.  If two fingerprints differ
in at most ``radius`` bits, there is a segment from which every chain of consecutive
segments stays within its share of the budget: the first k of them differ in at most
k * radius / SEGMENTS bits, for every k.  The longest chain with a budget of zero
must be equal, so it is the key that brings candidates together; the longer chains
prune them before the last one, the whole ring, decides.

Fingerprints that crowd under one key are dealt again by the longest chain with a
budget of one, once for each bit that may differ.  Such keys leave only that bit and
the last segment open, which bounds how many different fingerprints can share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlake.llm.common import documents, stored
from ledgerlake.llm.hashing import ASCII_LOWER, pieces
from ledgerlake.operators.components import components

WORDS = 5
BITS = 64
SEGMENTS = 7
RADIUS = 2
HASH_SEED = 42
# Different fingerprints under one key that are still compared as they are.
CROWD = 4096
# Rows compared by one call, about.
ROWS_PER_BUCKET = 20_000


def simhash(text: str | None, words: int = WORDS) -> int:
    """The majority of each bit over the hashes of all ``words``-word shingles; 0 without words."""
    ones, n, before = np.zeros(BITS, np.int64), 0, []
    for piece in pieces((text or "").encode("utf-8", "replace").translate(ASCII_LOWER)):
        found = before + piece.split()
        shingles = list(map(b" ".join, zip(*(found[k:] for k in range(words)), strict=False)))
        before = found[max(0, len(found) - words + 1):]
        for at in range(0, len(shingles), 1 << 16):
            some = shingles[at:at + (1 << 16)]
            hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in some), "<u8", len(some))
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        n += len(shingles)
    if not n:
        return xxh64_intdigest(b" ".join(before), HASH_SEED) if before else 0
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row; the 64 bits are a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), words) for t in batch["text"]], np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(
        run, "doc_id long, fingerprint long")


def chain(start: int, length: int) -> int:
    """The bits of ``length`` consecutive segments of the ring."""
    edges = [BITS * k // SEGMENTS for k in range(SEGMENTS + 1)]
    return sum((1 << edges[s % SEGMENTS + 1]) - (1 << edges[s % SEGMENTS]) for s in range(start, start + length))


def longest(radius: int, budget: int) -> int:
    """The longest chain that may differ in ``budget`` bits at most."""
    return max((k for k in range(SEGMENTS + 1) if k * radius // SEGMENTS <= budget), default=0)


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def run_links(ids: np.ndarray, values: np.ndarray, start: int, radius: int) -> list[tuple[int, int]]:
    """(document, smallest document reached) among fingerprints that share a key."""
    steps = [(np.uint64(chain(start, k)), k * radius // SEGMENTS) for k in range(1, SEGMENTS + 1)]
    steps = [s for s, after in zip(steps, [*steps[1:], (0, -1)], strict=True) if s[1] != after[1]]
    order = np.argsort(ids, kind="stable")
    ids, values = ids[order], values[order]
    found = []
    while len(ids) > 1:
        reached, queue, left = [], [0], np.arange(1, len(ids))
        while queue and len(left):
            apart = values[left] ^ values[queue.pop()]
            near = np.arange(len(left))
            for bits, budget in steps:
                near = near[np.bitwise_count(apart[near] & bits) <= budget]
            queue += left[near].tolist()
            reached += left[near].tolist()
            left = np.delete(left, near)
        found += [(int(ids[i]), int(ids[0])) for i in reached]
        ids, values = ids[left], values[left]
    return found


def links(classes: DataFrame, radius: int, crowd: int) -> DataFrame:
    """(doc_id, other) that connect all fingerprints which differ in at most ``radius`` bits."""
    exact, loose = longest(radius, 0), longest(radius, 1)
    keys = F.array([F.struct(F.lit(s).alias("start"), F.lit(signed(chain(s, exact))).alias("mask"))
                    for s in range(SEGMENTS if radius else 1)])
    open_bits = F.array([F.array([F.lit(signed(chain(s, loose) & ~(1 << b))) for b in range(BITS)
                                  if chain(s, loose) & ~chain(s, exact) & 1 << b]) for s in range(SEGMENTS)])

    def keyed(rows: DataFrame) -> DataFrame:
        """The rows that share their key with others, beside how many there are."""
        rows = rows.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = rows.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        return stored(rows.join(sizes, ["mask", "key"]), "fingerprint-keys")

    first = keyed(classes.select("doc_id", "fingerprint", F.explode(keys).alias("k"))
                  .select("doc_id", "fingerprint", "k.start", "k.mask"))
    met, crowded = first.where(F.col("n") <= crowd), first.where(F.col("n") > crowd)
    if loose > exact and not crowded.isEmpty():
        met = met.unionByName(keyed(crowded.select(
            "doc_id", "fingerprint", "start", F.explode(F.get(open_bits, F.col("start"))).alias("mask"))))
    else:
        met = first

    def compare(table: pa.Table) -> pa.Table:
        columns = {c: table[c].to_numpy() for c in ("mask", "key", "start", "doc_id", "fingerprint")}
        order = np.lexsort((columns["key"], columns["mask"]))
        masks, names, starts, ids, values = (columns[c][order] for c in columns)
        cuts = np.flatnonzero((np.diff(masks) != 0) | (np.diff(names) != 0)) + 1
        found = set()
        for a, b in zip([0, *cuts], [*cuts, len(order)], strict=True):
            found.update(run_links(ids[a:b], values[a:b].view(np.uint64), int(starts[a]), radius))
        return pa.table([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], names=["doc_id", "other"])

    buckets = met.count() // ROWS_PER_BUCKET + met.sparkSession.sparkContext.defaultParallelism
    return met.groupBy(F.pmod(F.xxhash64("mask", "key"), F.lit(buckets))).applyInArrow(
        compare, "doc_id long, other long")


def fingerprint_groups(docs: DataFrame, words: int = WORDS, radius: int = RADIUS, crowd: int = CROWD) -> DataFrame:
    """Per document: doc_id, fingerprint, and component_id, the smallest doc_id that links reach.

    Fingerprints link if they differ in at most ``radius`` bits (0 to SEGMENTS - 1).  Null
    and empty texts have fingerprint 0 and link like any other.  Rows that repeat a
    doc_id are kept; rows without one get the component of their fingerprint but never
    name it.
    """
    if not 0 <= radius < SEGMENTS:
        raise ValueError(f"radius must be from 0 to {SEGMENTS - 1}")
    found = stored(fingerprints(docs, words), "fingerprints")
    classes = stored(found.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")),
                     "fingerprint-classes")
    roots = components(links(classes, radius, crowd))
    names = classes.join(roots, F.col("doc_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("root", "doc_id").alias("component_id"))
    return found.join(names, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def group_by_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in two bits at most."""
    return fingerprint_groups(documents(spark, source_dir), words=3).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
