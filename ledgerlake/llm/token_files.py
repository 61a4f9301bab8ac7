"""Token files: ids of a tokenizer in canonical length-limited Huffman code.

A table of token files has one row per block.  A block holds whole documents and
is decoded without any other: its ``bits`` are the code words of all its ids one
after another, and ``offsets`` has the bit position of every 256th id, so that a
reader starts at any of them, or at all at once.  The code is canonical: the code
lengths per id (the small ``code`` table beside the blocks) define it fully.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.byte_level import WordEncoder, parts_of
from ledgerlake.llm.common import documents, stored
from ledgerlake.operators.joins import checked_broadcast
from ledgerlake.session import run_folder

MAX_CODE_BITS = 20
BLOCK_TOKENS = 1 << 19
STEP = 256
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
TEXT_BYTES_PER_FILE = 16 << 20
# A worker remembers the ids of so many words, twice: the latest, and those before them.
CACHED_WORDS = 500_000

# No token spans the place before a single space that a visible character follows.
WORD_START = re.compile(r" (?=[^\s]|[\x1c-\x1f])")
WIDE_SPACE = re.compile(r" (?:\s|\Z)")

IDS = "part int, block int, before long, doc_ids array<long>, counts array<long>, n_ids long, ids binary"


class RememberedWords(dict):
    """The ids of words that follow a space, as bytes; a word is encoded when it is first looked up.

    Words that differ only in their marks share the work on their letters.
    """

    def __init__(self, tokenizer: WordTokenizer, older: dict[str, bytes]):
        super().__init__()
        self.tokenizer, self.older = tokenizer, older

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            parts = [] if word.isalpha() else parts_of(word)
            if len(parts) > 1:
                later = self.tokenizer.words.later
                found = self[parts[0]] + b"".join([code for part in parts[1:] for code in later(part)])
            else:
                found = self.tokenizer.encode_words([word])[0]
        self[word] = found
        return found


class WordTokenizer:
    """Encodes texts with a byte-level tokenizer, each distinct word only once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.size = self.tokenizer.get_vocab_size()
        self.words = WordEncoder(self.tokenizer, [i.to_bytes(4, "little") for i in range(self.size)])
        self.cache = RememberedWords(self, {})

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word after a space."""
        return [b"".join(self.words.first(word)) for word in words]

    def words_of(self, text: str) -> list[str]:
        """Parts that are encoded on their own; a text with the string of an added token is one part."""
        if any(token in text for token in self.added):
            return [text]
        return WORD_START.split(text) if WIDE_SPACE.search(text) else text.split(" ")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, and the end id, as little-endian 32-bit integers."""
        split = [self.words_of(text or "") for text in texts]
        if len(self.cache) > CACHED_WORDS:
            self.cache.older = {}
            self.cache = RememberedWords(self, self.cache)
        heads = self.tokenizer.encode_batch_fast([words[0] for words in split], add_special_tokens=False)
        code, end = self.cache.__getitem__, np.array([END_ID], "<u4").tobytes()
        return [b"".join([np.array(head.ids, "<u4").tobytes(), *map(code, words[1:]), end])
                for head, words in zip(heads, split, strict=True)]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker process, kept from task to task."""
    return WordTokenizer(path)


def code_lengths(counts: np.ndarray, limit: int = MAX_CODE_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits, by package-merge; 0 for ids that never occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids do not fit in code words of {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    n, merges, packages = len(order), [], np.empty(0)
    for _ in range(limit):
        both = np.concatenate([weights, packages])
        rank = np.argsort(both, kind="stable")
        merges.append(rank < n)
        row = both[rank]
        packages = row[: len(row) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * n - 2
    for is_leaf in reversed(merges):
        leaves = int(is_leaf[:take].sum())
        lengths[order[:leaves]] += 1
        take = 2 * (take - leaves)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Code words in order of length, then id."""
    codes = np.zeros(len(lengths), np.uint64)
    code = previous = 0
    for i in np.lexsort((np.arange(len(lengths)), lengths)):
        if lengths[i]:
            code <<= int(lengths[i]) - previous
            previous = int(lengths[i])
            codes[i] = code
            code += 1
    return codes


def decoding_table(lengths: np.ndarray, bits: int) -> np.ndarray:
    """For every ``bits``-bit prefix: the id it starts with, times 32, plus its length."""
    table = np.zeros(1 << bits, np.uint32)
    codes = canonical_codes(lengths)
    used = np.flatnonzero(lengths)
    used = used[np.lexsort((used, lengths[used]))]
    filled = np.repeat((used << 5 | lengths[used]).astype(np.uint32), 1 << (bits - lengths[used]))
    if len(used):
        assert codes[used[0]] == 0
    table[: len(filled)] = filled
    return table


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, bytes]:
    """The code words of ``ids`` as bits, first bit highest, and every STEP-th bit offset."""
    sizes = lengths[ids]
    ends = np.cumsum(sizes)
    starts = ends - sizes
    words = starts >> 5
    wide = codes[ids] << (np.uint64(64) - (starts & 31).astype(np.uint64) - sizes.astype(np.uint64))
    n = int(ends[-1] >> 5) + 2 if len(ids) else 1
    # Bits of different ids never overlap, so sums (exact below 2 ** 53) equal unions.
    out = np.bincount(words, (wide >> np.uint64(32)).astype(np.float64), n)
    out += np.bincount(words + 1, (wide & np.uint64(0xFFFFFFFF)).astype(np.float64), n)
    return out.astype(">u4").tobytes(), starts[::STEP].astype("<u8").tobytes()


def unpack(data: bytes, offsets: bytes, n_ids: int, table: np.ndarray, bits: int) -> np.ndarray:
    """Decode a block from all its offsets at once, one id of each stretch per round."""
    words = np.concatenate([np.frombuffer(data, ">u4").astype(np.uint64), np.zeros(2, np.uint64)])
    pairs = words[:-1] << np.uint64(32) | words[1:]
    at = np.frombuffer(offsets, "<u8").astype(np.int64)
    out = np.zeros((STEP, len(at)), np.uint32)
    down = np.uint64(64 - bits)
    for i in range(STEP):
        if len(at) and i == n_ids - STEP * (len(at) - 1):
            at = at[:-1]  # the last stretch may be shorter
        found = table[(pairs[at >> 5] << (at & 31).astype(np.uint64)) >> down]
        out[i, : len(at)] = found >> 5
        at = at + (found & 31)
    return out.T.ravel()[:n_ids]


def id_kind(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def token_ids(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The ids of all documents in ascending doc_id order, in blocks of whole documents."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, block, before = word_tokenizer(tokenizer), TaskContext.get().partitionId(), 0, 0
        kind = id_kind(words.size)
        doc_ids: list[int] = []
        codes: list[bytes] = []

        def full() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(codes), "<u4").astype(kind)
            counts = [len(c) // 4 for c in codes]
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "before": before, "doc_ids": doc_ids, "counts": counts,
                "n_ids": sum(counts), "ids": ids.tobytes()}], pa.schema([
                    ("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("counts", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("ids", pa.binary())]))

        held = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                some = batch.slice(at, 64)
                for doc_id, code in zip(some["doc_id"].to_pylist(), words.encode(some["text"].to_pylist()), strict=True):
                    doc_ids.append(doc_id)
                    codes.append(code)
                    held += len(code) // 4
                    if held >= BLOCK_TOKENS:
                        yield full()
                        doc_ids, codes, held, block, before = [], [], 0, block + 1, before + held
        if doc_ids:
            yield full()

    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // TEXT_BYTES_PER_FILE + docs.sparkSession.sparkContext.defaultParallelism
    return stored(docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
                  .mapInArrow(encode, IDS), "token-ids")


def write_token_files(docs: DataFrame, tokenizer: str, path: str, limit: int = MAX_CODE_BITS) -> None:
    """Encode all texts and write ``path``/blocks and ``path``/code.

    Blocks follow one another in ascending doc_id order (by ``part``, then ``block``);
    ``before`` counts the ids of a part before a block.  Null and empty texts have only the end
    id; repeated rows are written each; an empty table gives files without rows.
    """
    ids, kind = token_ids(docs, tokenizer), id_kind(word_tokenizer(tokenizer).size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for data in batch["ids"]:
                found = np.bincount(np.frombuffer(data.as_buffer(), kind), minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], names=["id", "n"])

    # One row per id of the vocabulary at most.
    rows = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    lengths = code_lengths(counts, limit)
    codes = canonical_codes(lengths)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                bits, offsets = pack(np.frombuffer(row["ids"][0].as_buffer(), kind), lengths, codes)
                yield pa.record_batch([*(row[c] for c in ("part", "block", "before", "doc_ids", "counts", "n_ids")),
                                       pa.array([bits]), pa.array([offsets])],
                                      names=["part", "block", "before", "doc_ids", "counts", "n_ids", "bits", "offsets"])

    blocks = ids.mapInArrow(compress, IDS.replace("ids binary", "bits binary, offsets binary"))
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")
    spark = docs.sparkSession
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)],
                          "id long, bits int").coalesce(1).write.parquet(f"{path}/code")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: doc_id, start (ids of all documents before it), and its ids.

    ``ids`` are little-endian unsigned 32-bit integers and end with the end id.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    code = spark.read.parquet(f"{path}/code").toPandas()
    lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 1, np.int64)
    lengths[code["id"].to_numpy(np.int64)] = code["bits"].to_numpy(np.int64)
    bits = max(1, int(lengths.max()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths, bits)
        for batch in batches:
            for row in range(batch.num_rows):
                block = {c: batch[c][row] for c in batch.schema.names}
                ids = unpack(block["bits"].as_buffer(), block["offsets"].as_buffer(), block["n_ids"].as_py(), table, bits)
                counts = block["counts"].values.to_numpy()
                ends = np.cumsum(counts)
                data = pa.py_buffer(ids.astype("<u4").tobytes())
                cuts = pa.py_buffer(np.append(0, ends * 4).astype(np.int64).tobytes())
                yield pa.record_batch([
                    block["doc_ids"].values, pa.array(ends - counts + block["start"].as_py() + block["before"].as_py()), pa.array(counts),
                    pa.Array.from_buffers(pa.large_binary(), len(counts), [None, cuts, data]).cast(pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    # Only the totals of the parts, one small row for many blocks, are summed up in a single order.
    earlier = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    return blocks.join(checked_broadcast(starts), "part").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary")


def encode_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and return what the files hold per document."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_table(documents(spark, source_dir), tokenizer)


def token_table(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document of freshly written token files: place, number and checksum of its ids."""
    path = run_folder(docs.sparkSession, "token-files")
    write_token_files(docs, tokenizer, path)
    return read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
