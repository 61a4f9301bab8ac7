"""Document fingerprints that reveal what changed: invertible Bloom lookup tables.

A text is a set of paragraph digests.  Its fingerprint is a small table whose cells
hold, for the digests hashed to them, their count and their XOR.  Subtracting two
tables cancels the paragraphs in common; peeling cells with a single digest left
then lists the differing ones.  If peeling gets stuck, both tables are built anew
with twice the cells.

Paragraphs are cut by content, after every word whose hash ends in three zero bits
(eight words on average), so an edit changes only the paragraphs it touches.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import documents
from ledgerlake.llm.hashing import mixed, word_hashes
from ledgerlake.llm.repeats import BASE, BASE_INVERSE, powers
from ledgerlake.operators.joins import checked_broadcast

CELLS = 36
HASHES = 3
CUT_BITS = np.uint64(7)
ROWS_AT_ONCE = 250
CHARS_AT_ONCE = 4_000_000
TEXT_BYTES_PER_RANGE = 32 << 20


def paragraph_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, paragraph digest) of every distinct paragraph, sorted by text."""
    parts = [word_hashes(t) for t in texts]
    sizes = np.array([len(p) for p in parts], np.int64)
    words = np.concatenate([*parts, np.empty(0, np.uint64)])
    if not len(words):
        return np.empty(0, np.int64), words
    text = np.repeat(np.arange(len(texts)), sizes)
    last = (words & CUT_BITS) == 0
    last[np.cumsum(sizes)[sizes > 0] - 1] = True
    ends = np.flatnonzero(last) + 1
    starts = np.append(0, ends[:-1])
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(BASE, len(words)), out=sums[1:])
    digest = mixed((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(words))[starts])
    of = text[starts]
    order = np.lexsort((digest, of))
    of, digest = of[order], digest[order]
    new = np.append(True, (of[1:] != of[:-1]) | (digest[1:] != digest[:-1]))
    return of[new], digest[new]


class Tables:
    """One lookup table of ``cells`` cells for each of ``n`` texts."""

    def __init__(self, n: int, cells: int):
        self.cells = cells
        self.counts = np.zeros(n * cells, np.int64)
        self.keys = np.zeros(n * cells, np.uint64)
        self.checks = np.zeros(n * cells, np.uint64)

    def add(self, of: np.ndarray, digests: np.ndarray, signs: np.ndarray | int) -> None:
        """Add digests (sign 1) to the tables ``of`` their texts, or take them out (sign -1)."""
        signs = np.broadcast_to(np.asarray(signs, np.int64), digests.shape)
        third = self.cells // HASHES
        check = mixed(digests, 99)
        for k in range(HASHES):
            at = of * self.cells + k * third + (mixed(digests, k + 1) % np.uint64(third)).astype(np.int64)
            np.add.at(self.counts, at, signs)
            np.bitwise_xor.at(self.keys, at, digests)
            np.bitwise_xor.at(self.checks, at, check)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Empty the tables: (text, digest, sign) of what they held, and which were emptied."""
        found: list[tuple] = []
        while True:
            single = np.flatnonzero((np.abs(self.counts) == 1) & (self.checks == mixed(self.keys, 99)))
            if not len(single):
                break
            of, digests, signs = single // self.cells, self.keys[single], self.counts[single]
            order = np.lexsort((digests, of))
            of, digests, signs = of[order], digests[order], signs[order]
            new = np.append(True, (of[1:] != of[:-1]) | (digests[1:] != digests[:-1]))
            found.append((of[new], digests[new], signs[new]))
            self.add(of[new], digests[new], -signs[new])
        left = ((self.counts != 0) | (self.keys != 0)).reshape(-1, self.cells).any(1)
        empty = (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))
        return *(np.concatenate(x) for x in zip(empty, *found, strict=True)), ~left

    def encoded(self) -> list[str]:
        """Each table as text: counts, keys and 16-bit checks of its cells."""
        parts = [x.reshape(-1, self.cells) for x in (
            self.counts.astype("<u4"), self.keys.astype("<u8"), self.checks.astype("<u2"))]
        return [base64.b64encode(b"".join(p[i].tobytes() for p in parts)).decode() for i in range(len(parts[0]))]


def fingerprints(of: np.ndarray, digests: np.ndarray, n: int) -> list[str]:
    tables = Tables(n, CELLS)
    tables.add(of, digests, 1)
    return tables.encoded()


def differences(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int,
                cells: int = CELLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(pair, digest, sign) of paragraphs only in ``a`` (1) or only in ``b`` (-1), for ``n`` pairs."""
    done: list[tuple] = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    open_ = np.arange(n)
    while len(open_):
        place = np.full(n, -1)
        place[open_] = np.arange(len(open_))
        tables = Tables(len(open_), cells)
        for (of, digests), sign in ((a, 1), (b, -1)):
            here = place[of] >= 0
            tables.add(place[of[here]], digests[here], sign)
        of, digests, signs, emptied = tables.peel()
        sure = emptied[of] if len(of) else np.empty(0, bool)
        done.append((open_[of[sure]], digests[sure], signs[sure]))
        open_, cells = open_[~emptied], 2 * cells
    return tuple(np.concatenate(x) for x in zip(*done, strict=True))


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """Twice the paragraphs in common over all paragraphs of both texts; 1 for two empty texts."""
    pair, _, _ = differences(a, b, n)
    both = np.bincount(a[0], minlength=n) + np.bincount(b[0], minlength=n)
    return np.where(both == 0, 1.0, 1 - np.bincount(pair, minlength=n) / np.maximum(both, 1))


def edited(text: str, other: str) -> str:
    """The last third of ``text`` replaced by as many first characters of ``other``."""
    third = len(text) // 3
    return text[: len(text) - third] + other[:third]


def with_following(docs: DataFrame) -> DataFrame:
    """Documents by descending doc_id, dealt in ranges that each end with the next range's first row.

    Adds ``range`` and ``guest`` (true on that extra row).  The last range ends with
    the very first document.  Only one id per range reaches the driver.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // TEXT_BYTES_PER_RANGE + spark.sparkContext.defaultParallelism
    bounds = np.unique(np.array(docs.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.1 / n), np.int64))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.fillna(0).to_numpy(np.int64)).astype(np.int32))

    heads = (docs.select(range_of("doc_id").alias("range"), "doc_id").groupBy("range")
             .agg(F.max("doc_id").alias("doc_id")))
    above = Window.partitionBy(F.lit(0)).orderBy("range")
    heads = heads.select("doc_id", F.coalesce(
        F.lead("range").over(above), F.min("range").over(Window.partitionBy(F.lit(0)))).alias("to"))
    return (docs.withColumn("range", range_of("doc_id")).join(checked_broadcast(heads), "doc_id", "left")
            .select("doc_id", "text", F.posexplode(F.when(F.col("to").isNull(), F.array("range"))
                                                   .otherwise(F.array("range", "to"))).alias("guest", "range"))
            .repartitionById(len(bounds) + 1, "range").sortWithinPartitions("range", "guest", F.desc("doc_id"), "text"))


def fingerprint_batch(rows: list[tuple]) -> pa.RecordBatch:
    """Compare each row but the last with its edited text and with the row after it."""
    texts = [r[3] or "" for r in rows]
    own = [i for i, r in enumerate(rows[:-1]) if not r[1]]
    versions = [edited(texts[i], texts[i + 1]) for i in own]
    all_sets, n = paragraph_sets(texts), len(own)

    def of_rows(wanted: list[int]) -> tuple[np.ndarray, np.ndarray]:
        place = np.full(len(texts), -1)
        place[wanted] = np.arange(len(wanted))
        here = place[all_sets[0]] >= 0
        return place[all_sets[0][here]], all_sets[1][here]

    mine, following, changed = of_rows(own), of_rows([i + 1 for i in own]), paragraph_sets(versions)
    return pa.record_batch([
        pa.array([rows[i][2] for i in own], pa.int64()), pa.array([len(texts[i]) for i in own], pa.int64()),
        pa.array([hashlib.sha256(v.encode()).hexdigest() for v in versions], pa.string()),
        pa.array(fingerprints(*mine, n), pa.string()), pa.array(fingerprints(*changed, n), pa.string()),
        pa.array(likeness(mine, changed, n)), pa.array(likeness(mine, following, n))],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def fingerprint_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and a version of it whose last third comes from the next document.

    The next document has the next smaller doc_id, after the smallest the largest.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next.  Null texts count as empty; two empty texts are alike (1), an empty and
    another text are not (0); rows that repeat a doc_id follow one another.
    """
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        chars = 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("range", "guest", "doc_id", "text")), strict=True):
                held.append(row)
                chars += len(row[3] or "")
                if len(held) > ROWS_AT_ONCE or len(held) > 1 and chars > CHARS_AT_ONCE:
                    yield fingerprint_batch(held)
                    held, chars = held[-1:], len(held[-1][3] or "")
        if len(held) > 1:
            yield fingerprint_batch(held)

    return with_following(docs).select("range", "guest", "doc_id", "text").mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def fingerprint_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents and their edited versions, with their likeness."""
    return fingerprint_versions(documents(spark, source_dir))
