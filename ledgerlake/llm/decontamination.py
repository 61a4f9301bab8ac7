"""Find benchmark items inside documents: SimHash windows, Hamming blocks, exact check.

A text is compared with an item in windows of the item's own length.  Each window
and item gets a 64-bit SimHash of its five-word shingles.  Fingerprints within
``RADIUS`` bits of each other agree on at least one of ``RADIUS + 1`` bit blocks, so a
join on blocks finds every such pair; the weighted similarity of the full shingle
sets then decides.

Only windows that can reach the wanted similarity are fingerprinted: they share most
shingles with the item, so one shared shingle gives away where the window begins.  The
text is looked up at steps short enough that more places fall in an item than edits can hide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import documents, stored
from ledgerlake.operators.joins import checked_broadcast

WORDS = 5
SIMILARITY = 0.8
RADIUS = 20
# Places of a text that are looked up are at most so many words apart.
LONGEST_STEP = 10
SPACES = r"[\x20\x09-\x0D]+"
# A shingle's hash carries its weight, the number of its letters, in the low bits.
WEIGHT_BITS = (1 << 10) - 1


def words_of(text: Column) -> Column:
    """Lower-case words; a null or empty text has none."""
    trimmed = F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r"))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACES)).otherwise(F.array().cast("array<string>"))


def shingle(words: Column, at: Column) -> Column:
    """Hash of the five words from place ``at`` (from 0)."""
    return F.xxhash64(*[F.get(words, at + k) for k in range(WORDS)])


def places(words: Column, step: int = 1) -> Column:
    last = F.size(words) - WORDS
    return F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))


def weighted_shingles(words: Column) -> Column:
    """The distinct shingles of a window, each hash with its weight."""
    def one(at: Column) -> Column:
        letters = sum((F.length(F.get(words, at + k)) for k in range(WORDS)), F.lit(0))
        hashed = shingle(words, at).bitwiseAND(F.lit(~WEIGHT_BITS))
        return hashed.bitwiseOR(F.least(letters, F.lit(WEIGHT_BITS)).cast("long"))
    return F.array_distinct(F.transform(places(words), one))


def weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0).cast("long"), lambda n, s: n + s.bitwiseAND(F.lit(WEIGHT_BITS).cast("long")))


def simhash(shingles: Column) -> Column:
    """64 weighted votes: a bit is set if the shingles with it outweigh the others."""
    def vote(bit: Column) -> Column:
        # The low bits hold the weight, so the votes come from a second hash.
        ahead = F.aggregate(shingles, F.lit(0).cast("long"), lambda n, s: n + s.bitwiseAND(
            F.lit(WEIGHT_BITS).cast("long")) * (F.getbit(F.xxhash64(s), bit).cast("long") * 2 - 1))
        return F.when(ahead > 0, F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long"))
    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), vote), F.lit(0).cast("long"),
                       lambda a, b: a.bitwiseOR(b))


def blocks(fingerprint: Column, radius: int) -> Column:
    """(number, bits) of ``radius + 1`` blocks that together make up the fingerprint."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.struct(F.lit(i).alias("no"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(
        F.lit((1 << (b - a)) - 1).cast("long")).alias("bits"))
        for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))])


def windows(docs: DataFrame, items: DataFrame, step: int) -> DataFrame:
    """Item-sized windows (doc_id, start, length) that share a shingle with an item in place."""
    known = checked_broadcast(items.select(F.size("words").alias("length"), "words", F.posexplode(
        F.transform(places(F.col("words")), lambda i: shingle(F.col("words"), i))).alias("within", "hash"))
        .select("length", "within", "hash").distinct())
    found = docs.select("doc_id", words_of(F.col("text")).alias("words")).select("doc_id", F.explode(F.transform(
        places(F.col("words"), step), lambda i: F.struct(i.alias("at"), shingle(F.col("words"), i).alias("hash")))).alias("s"))
    return (found.select("doc_id", "s.*").join(known, "hash")
            .select("doc_id", F.greatest(F.col("at") - F.col("within"), F.lit(0)).alias("start"), "length").distinct())


def short_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold the words of an item of fewer than ``WORDS`` words, in a row."""
    lengths = [r[0] for r in items.select(F.size("words")).distinct().collect()]

    def runs(n: int) -> Column:
        """All runs of ``n`` words, joined by spaces."""
        last = F.size("words") - n
        starts = F.when(last >= 0, F.sequence(F.lit(1), last + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.array_join(F.slice("words", i, n), " "))

    held = docs.select("doc_id", words_of(F.col("text")).alias("words")).select("doc_id", F.explode(F.array_distinct(
        F.concat(F.array().cast("array<string>"), *map(runs, lengths)))).alias("run"))
    wanted = checked_broadcast(items.select("item_id", F.array_join("words", " ").alias("run")))
    return held.join(wanted, "run").select("doc_id", "item_id", F.lit(1.0).alias("similarity"))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                      radius: int = RADIUS) -> DataFrame:
    """(doc_id, item_id, similarity) of every item that a document holds, nearly or exactly.

    Similarity is the weight of the shingles in common over the weight of all shingles
    of window and item.  An item with fewer than five words is found where exactly its
    words follow one another (similarity 1).  Null and empty items and documents match nothing.  Items that repeat are
    reported each; of several windows the most similar counts.
    """
    docs = docs.select("doc_id", "text")
    every = stored(benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0), "items")
    items = every.where(F.size("words") >= WORDS)
    shortest = items.agg(F.min(F.size("words"))).first()[0] or WORDS
    met = stored(windows(docs, items, min(LONGEST_STEP, max(1, (shortest - WORDS + 1) // 2))), "windows")
    per_doc = checked_broadcast(met.groupBy("doc_id").agg(F.collect_set(F.struct("start", "length")).alias("windows")))
    cut = (docs.join(per_doc, "doc_id").select("doc_id", words_of(F.col("text")).alias("words"), "windows")
           .select("doc_id", F.explode(F.transform("windows", lambda w: F.struct(
               w["length"].alias("length"), F.slice("words", w["start"] + 1, w["length"]).alias("words")))).alias("w"))
           .select("doc_id", "w.*"))

    def hashed(rows: DataFrame, key: str) -> DataFrame:
        sets = stored(rows.select(key, "length", weighted_shingles(F.col("words")).alias(f"{key}_set")), "shingles")
        # Windows are cut for items of one length and meet only those.
        prints = stored(sets.withColumn(f"{key}_print", simhash(F.col(f"{key}_set"))), "fingerprints")
        return prints.withColumn("block", F.explode(blocks(F.col(f"{key}_print"), radius)))

    near = F.bit_count(F.col("doc_id_print").bitwiseXOR(F.col("item_id_print"))) <= radius
    pairs = hashed(cut, "doc_id").join(checked_broadcast(hashed(items.withColumn("length", F.size("words")), "item_id")), ["length", "block"]).where(near)
    common = weight(F.array_intersect("doc_id_set", "item_id_set"))
    alike = common / (weight(F.col("doc_id_set")) + weight(F.col("item_id_set")) - common)
    found = pairs.select("doc_id", "item_id", alike.alias("similarity")).where(F.col("similarity") >= similarity)
    return (found.unionByName(short_matches(docs, every.where(F.size("words") < WORDS)))
            .groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity")))


def find_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the benchmark items that it holds and the closest similarity."""
    docs = documents(spark, source_dir)
    found = benchmark_matches(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet")).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("items"), F.max("similarity").alias("similarity"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.col("items").isNotNull().alias("contaminated"), "items", "similarity")
