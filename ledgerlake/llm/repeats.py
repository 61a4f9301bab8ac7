"""Remove long passages that repeat across documents: Rabin-Karp windows.

Every window of ``length`` consecutive words gets a rolling hash.  A window that
also starts in a document with a smaller id is a repeat; the words that repeats
cover merge into maximal intervals, which are cut from the text.

Hashes travel in packed blocks, one per slice of documents and hash bucket: about
nine bytes a window.  Before packing, each slice settles its own repeats and sends
a window once for the smallest document that holds it, so a passage that a third
of all documents share reaches its bucket once per slice, not once per document.

Hashes have 64 bits and are not compared word by word: among n windows, about
n * n / 2**65 pairs of different windows share a hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import documents
from ledgerlake.llm.hashing import mixed, word_hashes

WINDOW = 50
SLICE_WORDS = 1_500_000
WINDOWS_PER_BUCKET = 2_000_000
BASE = 0x5851F42D4C957F2D
BASE_INVERSE = pow(BASE, -1, 1 << 64)

BLOCK = "bucket int, hashes binary, gaps binary, docs binary, firsts binary"
FOUND = "share int, doc_ids binary, starts binary"
STARTS = "doc_id long, starts array<int>"


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def rolling_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The polynomial hash of every run of ``length`` word hashes, from prefix sums."""
    n = len(words)
    if n < length:
        return np.empty(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words * powers(BASE, n), out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * powers(BASE_INVERSE, n - length + 1))


def planes(values: np.ndarray) -> bytes:
    """Integers as byte planes; the planes of mostly zeros compress away."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def deltas(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=values.dtype.type(0))


def firsts_of_runs(values: np.ndarray) -> np.ndarray:
    """For each element of a sorted array, the index where its run of equal values begins."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))


def starts_by_doc(found: pa.Table) -> pa.Table:
    """One row per document with the starts of its repeated windows, from packed finds."""
    docs = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in found["doc_ids"]])
    starts = np.concatenate([np.frombuffer(x.as_buffer(), np.int32) for x in found["starts"]])
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    cuts = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
    offsets = np.append(cuts, len(docs)).astype(np.int32)
    return pa.table([pa.array(docs[cuts]), pa.ListArray.from_arrays(pa.array(offsets), pa.array(starts))],
                    names=["doc_id", "starts"])


def pack_slice(ids: list[int], hashes: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """The windows of a slice of documents, settled among themselves, by hash bucket."""
    order = np.argsort(np.array(ids, np.int64), kind="stable")
    docs = np.array(ids, np.int64)[order]
    parts = [hashes[i] for i in order]
    firsts = np.cumsum([0, *map(len, parts)])[:-1].astype(np.uint32)
    window = np.concatenate(parts)
    of = np.repeat(np.arange(len(docs), dtype=np.int32), [len(p) for p in parts])
    by_hash = np.argsort(window, kind="stable")
    smallest = docs[of[by_hash[firsts_of_runs(window[by_hash])]]]
    repeated = np.zeros(len(window), bool)
    repeated[by_hash] = docs[of[by_hash]] > smallest
    rows: list[tuple] = []
    send = np.flatnonzero(~repeated).astype(np.uint32)
    bucket = (window[send] % np.uint64(buckets)).astype(np.int32)
    by_bucket = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))

    def located(at: np.ndarray) -> tuple[bytes, bytes, bytes]:
        """The places ``at``, with the ids and first places of only the documents that they lie in."""
        held = of[at]
        held = held[np.flatnonzero(np.diff(held, prepend=-1))]
        return planes(deltas(at)), planes(deltas(docs[held])), planes(deltas(firsts[held]))

    for b in np.flatnonzero(np.diff(edges)).tolist():
        at = send[by_bucket[edges[b]:edges[b + 1]]]
        rows.append((b, window[at].tobytes(), *located(at)))
    settled = np.flatnonzero(repeated).astype(np.uint32)
    if len(settled):
        rows.append((int(docs[0] % buckets), None, *located(settled)))
    return pa.record_batch([pa.array(c, t) for c, t in zip(
        zip(*rows, strict=True), (pa.int32(), *[pa.binary()] * 4), strict=True)],
        names=["bucket", "hashes", "gaps", "docs", "firsts"])


def repeated_starts(blocks: pa.Table, shares: int) -> pa.Table:
    """The windows of one hash bucket that also start in a document with a smaller id.

    Finds are packed in one row per share of the documents.
    """
    docs, starts, window = [], [], []
    for block in blocks.to_pylist():
        at = np.cumsum(from_planes(block["gaps"], np.uint32), dtype=np.uint32)
        ids = np.cumsum(from_planes(block["docs"], np.int64))
        firsts = np.cumsum(from_planes(block["firsts"], np.uint32), dtype=np.uint32)
        of = np.searchsorted(firsts, at, side="right") - 1
        docs.append(ids[of])
        starts.append(at - firsts[of])
        window.append(np.frombuffer(block["hashes"], np.uint64) if block["hashes"] is not None else None)
    known = [(d, s) for d, s, w in zip(docs, starts, window, strict=True) if w is None]
    open_ = [(d, s, w) for d, s, w in zip(docs, starts, window, strict=True) if w is not None]
    if open_:
        doc, start, hashes = (np.concatenate(x) for x in zip(*open_, strict=True))
        order = np.lexsort((doc, hashes))
        repeated = order[doc[order] > doc[order[firsts_of_runs(hashes[order])]]]
        known.append((doc[repeated], start[repeated]))
    doc, start = (np.concatenate(x) for x in zip(*known, strict=True))
    share = (mixed(doc.view(np.uint64)) % np.uint64(shares)).astype(np.int32)
    order = np.argsort(share, kind="stable")
    cuts = np.flatnonzero(np.diff(share[order], prepend=-1))
    parts = np.split(order, cuts[1:]) if len(order) else []
    return pa.table([pa.array(share[order][cuts]), pa.array([doc[p].tobytes() for p in parts], pa.binary()),
                     pa.array([start[p].astype(np.int32).tobytes() for p in parts], pa.binary())],
                    names=["share", "doc_ids", "starts"])


def cut_batch(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Cut the repeated windows out of each text."""
    counts, kept, intervals = [], [], []
    for text, starts in zip(batch["text"], batch["starts"], strict=True):
        words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
        cover = np.zeros(len(words) + 1, np.int32)
        if starts.is_valid:
            at = starts.values.to_numpy()
            np.add.at(cover, at, 1)
            np.add.at(cover, at + length, -1)
        gone = np.cumsum(cover) > 0
        edges = np.flatnonzero(np.diff(gone, prepend=False)).tolist()
        counts.append(len(words))
        spans = list(zip(edges[::2], edges[1::2], strict=True))
        intervals.append([{"first": a, "end": b} for a, b in spans])
        left, at = [], 0
        for a, b in [*spans, (len(words), len(words))]:
            left += words[at:a]
            at = b
        kept.append(b" ".join(left).decode("utf-8", "surrogatepass"))
    span = pa.struct([("first", pa.int64()), ("end", pa.int64())])
    return pa.record_batch([batch["doc_id"], pa.array(counts, pa.int64()),
                            pa.array(intervals, pa.list_(span)), pa.array(kept, pa.string())],
                           names=["doc_id", "n_words", "removed", "kept"])


def without_repeats(docs: DataFrame, length: int = WINDOW,
                    windows_per_bucket: int = WINDOWS_PER_BUCKET) -> DataFrame:
    """Each document without the passages that a document with a smaller id also has.

    Returns doc_id, n_words, removed (maximal word intervals, end exclusive) and kept
    (the words left, joined by one space).  Null and empty texts have no words; texts
    shorter than the window keep all of them; a passage that repeats only inside one
    document stays, as do repeated rows of one doc_id.
    """
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // (6 * windows_per_bucket) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        hashes: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = rolling_hashes(word_hashes(text.as_py()), length)
                if len(found) and doc_id.is_valid:
                    ids.append(doc_id.as_py())
                    hashes.append(found)
                    held += len(found)
                if held >= SLICE_WORDS:
                    yield pack_slice(ids, hashes, buckets)
                    ids, hashes, held = [], [], 0
        if held:
            yield pack_slice(ids, hashes, buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                yield cut_batch(batch.slice(at, 1000), length)

    starts = (docs.mapInArrow(pack, BLOCK)
              .groupBy("bucket").applyInArrow(lambda blocks: repeated_starts(blocks, buckets), FOUND)
              .groupBy("share").applyInArrow(starts_by_doc, STARTS))
    return docs.join(starts.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_words long, removed array<struct<first: long, end: long>>, kept string")


def remove_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier document, and a digest of the rest."""
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["first"])
    return without_repeats(documents(spark, source_dir)).select(
        "doc_id", "n_words", gone.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
