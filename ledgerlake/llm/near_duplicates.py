"""Group near-duplicate texts: MinHash with tensored banding, then exact comparison.

A text is the set of its distinct word shingles.  Two small collections of band
hashes are computed per set, and a table key pairs one band of each: t + t bands
give t * t tables, so the minhash work is about the square root of what separate
tables need.  Equal sets are one class from the start and only their smallest
document is hashed into tables.

Tables only propose.  Proposals that agree in enough bands join sets to families,
and every pair within a family is compared on its full sets.  Large families are
compared in tiles, two blocks of documents at a time, so no task ever holds one
whole; a tile reports its components, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import documents, stored
from ledgerlake.llm.hashing import mixed, word_hashes
from ledgerlake.operators.components import components
from ledgerlake.operators.joins import checked_broadcast

WORDS = 5
PERCENT = 80
BAND_ROWS = 2
# The chance that a pair exactly at the threshold has no band in common, per collection.
MISS = 3e-4
# Bands of all that two sets must share to be put in one family.
SHARED_BANDS = 4
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 1_000_000


def bands_for(percent: int) -> int:
    """Bands per collection so that a pair at the threshold is missed with chance MISS at most."""
    return max(2, math.ceil(math.log(MISS) / math.log(1 - (min(percent, 99) / 100) ** BAND_ROWS)))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct ``words``-word shingles; A-Z count as a-z.

    A text with fewer words is one shingle, a text without words the empty set.
    """
    ascii_lower = (text or "").translate(LOWER)
    hashes = word_hashes(ascii_lower)
    if not len(hashes):
        return hashes
    n = max(1, len(hashes) - words + 1)
    out = np.full(n, len(hashes) if len(hashes) < words else words, np.uint64)
    for k in range(min(words, len(hashes))):
        out = mixed(out ^ hashes[k:k + n])
    return np.unique(out)


LOWER = {c: c + 32 for c in range(65, 91)}


def signatures(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """Band hashes (sets x 2 * bands) of non-empty sets."""
    values = np.concatenate(sets)
    firsts = np.cumsum([0, *map(len, sets)])[:-1]
    out = np.zeros((len(sets), 2 * bands), np.uint64)
    for b in range(2 * bands):
        for r in range(BAND_ROWS):
            turn = np.uint64(0x9E3779B97F4A7C15 * (2 * (b * BAND_ROWS + r) + 1) & 0xFFFFFFFFFFFFFFFF)
            least = np.minimum.reduceat((values ^ (turn >> np.uint64(7))) * turn, firsts)
            out[:, b] = mixed(out[:, b] ^ least, b)
    return out


def sketch(docs: DataFrame, words: int, bands: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit hash of the shingle set, and its band hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets = [shingle_set(t.as_py(), words) for t in batch["text"]]
                full = np.array([i for i, s in enumerate(sets) if len(s)], np.int64)
                found = np.zeros((len(sets), 2 * bands), np.uint64)
                names = np.zeros((len(sets), 2), np.uint64)
                if len(full):
                    found[full] = signatures([sets[i] for i in full], bands)
                    names[full] = [(s.sum(), mixed(s, 1).sum()) for s in (sets[i] for i in full)]
                offsets = np.arange(0, found.size + 1, 2 * bands, dtype=np.int32)
                yield pa.record_batch([
                    batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(names[:, 0].view(np.int64)), pa.array(names[:, 1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel().view(np.int64)))],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def families(classes: DataFrame, bands: int) -> DataFrame:
    """(doc_id, family) of sets that some table and enough bands put together.

    Sets join the smallest document of their bucket if they share enough bands with it.
    The sets of a bucket that still holds several families are dealt again by each further
    band, until a bucket's own bands are enough; so no pair depends on which document leads.
    """
    of = classes.select("doc_id", "bands")
    left = F.posexplode(F.slice("bands", 1, bands))
    keys = (classes.select("doc_id", "bands", left.alias("i", "one"))
            .select("doc_id", "i", "one", F.posexplode(F.slice("bands", bands + 1, bands)).alias("j", "two"))
            .select("doc_id", "i", "j", F.lit(-1).alias("last"), F.xxhash64("i", "one", "j", "two").alias("key")))
    shared = sum(F.when(F.col("bands")[i] == F.col("leader_bands")[i], 1).otherwise(0) for i in range(2 * bands))
    links = []
    for held in range(2, SHARED_BANDS + 1):
        leaders = (keys.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("high"))
                   .where("leader < high").drop("high"))
        met = stored(keys.join(leaders, "key"), "buckets")
        pairs = stored(met.select("doc_id", "leader").where("doc_id <> leader").distinct().join(of, "doc_id")
                       .join(of.select(F.col("doc_id").alias("leader"), F.col("bands").alias("leader_bands")), "leader")
                       .select("doc_id", "leader", (shared >= SHARED_BANDS).alias("close")), "pairs")
        links.append(pairs.where("close").select("doc_id", "leader"))
        found = components(reduce(DataFrame.unionByName, links))
        if held == SHARED_BANDS:
            break
        family = F.coalesce("root", "doc_id")
        several = stored(met.join(checked_broadcast(found), met["doc_id"] == found["node"], "left").groupBy("key").agg(
            F.min(family).alias("low"), F.max(family).alias("high")).where("low < high").select("key"), "mixed-buckets")
        if several.isEmpty():
            break
        # Only bands that several families have can join them, and only documents with enough of those.
        listed = (of.join(found, of["doc_id"] == found["node"], "left")
                  .select("doc_id", family.alias("family"), F.posexplode("bands").alias("next", "band")))
        common = listed.groupBy("next", "band").agg(F.min("family").alias("low"), F.max("family").alias("high")).where("low < high")
        more = (listed.join(common.select("next", "band"), ["next", "band"]).groupBy("doc_id")
                .agg(F.collect_list(F.struct("next", "band")).alias("more")).where(F.size("more") >= SHARED_BANDS))
        # Bands are added in ascending order, after the first of either collection, so each choice
        # comes once.  As many must follow the next band as are still wanted after it.
        later = F.array_sort(F.filter("more", lambda x: x["next"] > F.greatest("last", F.when(
            x["next"] < bands, F.col("i")).otherwise(F.col("j") + bands))))
        later = F.slice(later, F.lit(1), F.greatest(F.size(later) - (SHARED_BANDS - held - 1), F.lit(0)))
        keys = stored(met.join(checked_broadcast(several), "key", "left_semi").join(more, "doc_id")
                      .select("doc_id", "i", "j", "key", F.inline(later))
                      .select("doc_id", "i", "j", F.col("next").alias("last"), F.xxhash64("key", "next", "band").alias("key")),
                      "dealt-again")
    return found.select(F.col("node").alias("doc_id"), F.col("root").alias("family")).unionByName(
        found.select(F.col("root").alias("doc_id"), F.col("root").alias("family")).distinct())


def tile_components(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """(document, smallest document of its component) by comparing full sets."""
    order = np.argsort(ids, kind="stable")
    ids, sets = ids[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    values, at = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    marked = np.zeros(len(values), bool)
    open_ = np.arange(len(ids))
    columns, firsts = at, ends - sizes
    found = []
    while len(open_):
        root, queue = open_[0], [open_[0]]
        taken = np.zeros(len(ids), bool)
        taken[root] = True
        while queue:
            i = queue.pop()
            marked[at[ends[i] - sizes[i]:ends[i]]] = True
            common = np.add.reduceat(marked[columns], firsts, dtype=np.int64)
            marked[at[ends[i] - sizes[i]:ends[i]]] = False
            union = sizes[i] + sizes[open_] - common
            new = open_[(100 * common >= percent * union) & ~taken[open_]]
            taken[new] = True
            queue += new.tolist()
        found += [(int(ids[i]), int(ids[root])) for i in np.flatnonzero(taken) if i != root]
        open_ = open_[~taken[open_]]
        if len(open_):
            columns = np.concatenate([at[ends[i] - sizes[i]:ends[i]] for i in open_])
            firsts = np.cumsum(sizes[open_]) - sizes[open_]
    return found


def linked(docs: DataFrame, classes: DataFrame, bands: int, words: int, percent: int) -> DataFrame:
    """(doc_id, root) of every class that has a link to another one, but for the roots."""
    members = stored(families(classes, bands).join(classes.select("doc_id", "n_shingles"), "doc_id"), "families")
    blocks = members.groupBy("family").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    tiles = members.join(blocks, "family").select(
        "doc_id", "family", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
        "blocks").where("blocks <= 2 or own <> other").select(
        "doc_id", "family", F.when(F.col("blocks") <= 2, 0).otherwise(F.least("own", "other")).alias("low"),
        F.when(F.col("blocks") <= 2, 0).otherwise(F.greatest("own", "other")).alias("high")).distinct()

    def compare(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        pairs = tile_components(ids, [shingle_set(t.as_py(), words) for t in tile["text"]], percent)
        return pa.table([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], names=["doc_id", "root"])

    texts = docs.join(checked_broadcast(tiles), "doc_id")
    found = texts.groupBy("family", "low", "high").applyInArrow(compare, "doc_id long, root long")
    return components(found).select(F.col("node").alias("doc_id"), F.col("root"))


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The group of every document: doc_id, n_shingles and component_id.

    Two documents are linked if ``100 * common >= percent * union`` of their shingle
    sets; component_id is the smallest doc_id that links reach.  Documents without
    words (null or empty texts too) have no shingles and are alone; rows that repeat
    a doc_id get the same component each.  Rows without a doc_id never name a component.
    """
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    bands = bands_for(percent)
    sketched = stored(sketch(docs, words, bands), "sketches")
    same = sketched.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(
        F.min(F.struct("doc_id", "n_shingles", "bands")).alias("x"))
    classes = stored(same.select("set_a", "set_b", "x.*"), "shingle-sets")
    roots = linked(docs, classes, bands, words, percent)
    names = classes.select("set_a", "set_b", "doc_id").join(roots, "doc_id", "left").select(
        "set_a", "set_b", F.coalesce("root", "doc_id").alias("component_id"))
    return sketched.join(names, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component_id")),
                                           "doc_id").alias("component_id"))


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 per cent or more."""
    return near_duplicate_groups(documents(spark, source_dir), words=3, percent=85).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
