"""Token alignment, fingerprint groups and hard negatives against direct computations on made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from operator import add

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerlake.llm import fingerprint_groups, hard_negatives, near_duplicates

DOCS = "doc_id long, text string, lang string, fingerprint string, place int"


def text(seed: int, words: int) -> str:
    """Invented words, the same for each seed."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeFG1"), rng.integers(1, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, nulls, blanks, other scripts, special strings and a long text; the last columns are extra."""
    base = text(1, 150)
    texts = [base, base + " end", base, None, "", "  \n ", "one", "one two", text(2, 9000), "日本語 " * 40 + "x  y\t z",
             " lead <|endoftext|> <s> café　wïde\x1c x", "a ▁ b", "日" * 30_000, base.upper()]
    out = [(i, t, None, "x", i) for i, t in enumerate(texts)]
    return [*out, out[6]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def quick(sides, ends) -> list[tuple[list[int], list[int]]]:
    out, place = [([], [])], [0, 0]
    while place[0] < len(ends[0]) or place[1] < len(ends[1]):
        at = [e[p] if p < len(e) else np.inf for e, p in zip(ends, place, strict=True)]
        k = int(at[1] < at[0])
        out[-1][k].append(sides[k][0][place[k]])
        place[k] += 1
        if k == 0 and at[0] == at[1]:
            out[-1][1].append(sides[1][0][place[1]])
            place[1] += 1
            out.append(([], []))
    return out[:-1]


def plain_simhash(value: str | None, n: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reached(ids: list[int], values: list[int], radius: int) -> dict[int, int]:
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, x in zip(ids, values, strict=True):
            for b, y in zip(ids, values, strict=True):
                if (x ^ y).bit_count() <= radius and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprints_equal_a_plain_count(docs, rows, monkeypatch):
    monkeypatch.setattr("ledgerlake.llm.hashing.PIECE_BYTES", 500)
    got = {r["doc_id"]: r for r in fingerprint_groups.fingerprint_groups(docs, words=3).collect()}
    want = {r[0]: plain_simhash(r[1], 3) for r in rows}
    assert {i: r["fingerprint"] % (1 << 64) for i, r in got.items()} == want
    assert {i: r["component_id"] for i, r in got.items()} == smallest_reached(list(want), list(want.values()), 2)
    assert got[3]["component_id"] == got[4]["component_id"] == 3


@pytest.mark.parametrize(("radius", "crowd"), [(0, 4), (1, 4), (2, 4), (2, 4096), (4, 8)])
def test_links_lose_no_pair(spark, radius, crowd):
    rng = np.random.default_rng(radius)
    centres = rng.integers(0, 1 << 63, 12, np.uint64)
    values = sorted({int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), False)) for c in centres for _ in range(25)})
    ids = rng.permutation(len(values)).tolist()
    classes = spark.createDataFrame([(i, v - (1 << 64) if v >> 63 else v) for i, v in zip(ids, values, strict=True)],
                                    "doc_id long, fingerprint long")
    found = fingerprint_groups.links(classes, radius, crowd).collect()
    of = dict(zip(ids, values, strict=True))
    root = {i: i for i in ids}
    for _ in range(len(ids)):
        before = dict(root)
        for a, b in found:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    assert root == smallest_reached(ids, values, radius)
    assert all(of[a] != of[b] for a, b in found)


def test_rows_without_id_never_name_a_group(spark):
    docs = spark.createDataFrame([(None, "same text here"), (5, "same text here"), (7, "same text here")], "doc_id long, text string")
    assert {(r[0], r[2]) for r in fingerprint_groups.fingerprint_groups(docs).collect()} == {(None, 5), (5, 5), (7, 5)}
    assert fingerprint_groups.fingerprint_groups(docs.limit(0)).count() == 0


VECTORS = "vec_id long, label int, vector array<float>, anchor_id string"


def plain_negatives(rows: list[tuple], every: int) -> set[tuple]:
    rows = [r for r in rows if None not in r[:3] and all(x is not None and np.isfinite(x) for x in r[2])]
    size = max(len(r[2]) for r in rows)
    points = {r[0]: np.floor(256 * np.array([*r[2], *[0] * (size - len(r[2]))])).astype(int) for r in rows}
    label, out = {r[0]: r[1] for r in rows}, set()
    for a in (i for i in points if i % every == 0):
        order = sorted((int(-points[i] @ points[a]), i) for i in points if i != a)
        for minus, p in [x for x in order if label[x[1]] == label[a]][:5]:
            fit = [(i, -s) for s, i in order if label[i] != label[a] and 50 * -minus <= 100 * -s <= 95 * -minus]
            out |= {(a, p, k, i, -minus, s) for k, (i, s) in enumerate(fit[:3], 1)}
    return out


@pytest.mark.parametrize("per_block", [7, hard_negatives.ANCHORS_PER_BLOCK])
def test_hard_negatives_equal_brute_force(spark, per_block, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", per_block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 20))
    rows = [(i, int(rng.integers(0, 4)), (centres[i % 6] + rng.normal(size=20) * rng.choice([0.1, 1])).tolist(), "x") for i in range(300)]
    rows += [(i, i % 4, centres[0].tolist(), None) for i in range(300, 360)]  # one common vector: ties
    rows += [(400, None, [1.0] * 20, "x"), (410, 1, None, "x"), (420, 1, [float("nan")] * 20, "x"), (430, 1, [None] * 20, "x"),
             (440, 1, [float("inf"), *[0.0] * 19], "x"), (450, 2, [3.0, 1.0], "x"), (460, 3, [0.0] * 20, "x"), (470, 9, [1.0] * 20, "x")]
    rows = [(i, y, None if v is None else [None if x is None else float(np.float32(x)) for x in v], z) for i, y, v, z in rows]
    table = spark.createDataFrame(rows, VECTORS).repartition(5)
    got = hard_negatives.hard_negatives(table, table["vec_id"] % 10 == 0)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) > 100
    assert set(found) == plain_negatives(rows, 10)


def test_hard_negatives_without_anchors(spark):
    table = spark.createDataFrame([(1, 1, [1.0], "x"), (10, 2, [1.0], "x")], VECTORS)
    assert hard_negatives.hard_negatives(table.limit(0), table["vec_id"] > 0).count() == 0
    assert hard_negatives.hard_negatives(table, table["vec_id"] == 10).count() == 0


def test_near_duplicate_groups_equal_brute_force_on_whole_documents(spark, data_dir):
    """All pairs at 85 per cent: such sets share at least one of the rarest 16 per cent of either one's shingles."""
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet")).select("doc_id", "text")
    sets = {}
    for i, value in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    often = Counter(s for some in sets.values() for s in some)
    holders: dict[tuple, list[int]] = {}
    root = {i: i for i in sets}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, some in sorted(sets.items()):
        rare = sorted(some, key=lambda s: (often[s], s))[:len(some) - 85 * len(some) // 100 + 1]
        for j in {j for s in rare for j in holders.get(s, [])}:
            if 100 * len(some & sets[j]) >= 85 * len(some | sets[j]):
                low, high = sorted((top(i), top(j)))
                root[high] = low
        for s in rare:
            holders.setdefault(s, []).append(i)
    got = near_duplicates.near_duplicate_groups(docs, 3, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), top(i)) for i, s in sets.items()}
    assert any(top(i) != i for i in sets)
