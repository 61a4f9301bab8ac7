"""Corpus operators on small made-up texts, compared with direct computations."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import (
    byte_level,
    decontamination,
    mixing,
    near_duplicates,
    private_data,
    quality,
    repeats,
    sharding,
    sketches,
    token_files,
    toxicity,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row int"


def text(seed: int, words: int) -> str:
    """Invented words, the same for each seed."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 6)) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, nulls, blanks, repeated rows and a long text; ``row`` is an extra column."""
    base = text(1, 120).split()
    near = " ".join([*base[:60], "changed", *base[61:]])
    texts = [" ".join(base), near, " ".join(base), None, "", "  \n ", "one", text(2, 70) + "\n" + text(3, 9000),
             text(4, 30) + " " + " ".join(base[20:90]) + " " + text(5, 10), "one"]
    out = [(i, t, None if i % 4 == 0 else "en", ["a", "a", "b", None][i % 4], None, i) for i, t in enumerate(texts)]
    return [*out, out[-1]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_shards_have_equal_rows_and_gapless_slots(docs, none):
    got = sharding.interleaved_shards(docs, 4, rows_per_slice=3).collect()
    assert len(got) == 11
    sizes = {s: sorted(r["slot"] for r in got if r["shard"] == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in sizes.values())
    assert {len(v) for v in sizes.values()} == {2, 3}
    assert sharding.interleaved_shards(none, 4).count() == 0


def test_shards_hold_the_mixture(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"),
                                    F.when(F.col("id") % 4 == 0, "rare").otherwise("often").alias("source"))
    got = sharding.interleaved_shards(docs, 10, rows_per_slice=300).where("doc_id % 4 = 0")
    assert {r["count"] for r in got.groupBy("shard").count().collect()} <= {99, 100, 101}


def test_raked_weights_meet_the_targets(spark):
    cells = spark.createDataFrame([("a", "x", 900), ("a", "y", 100), ("b", "x", 500), ("b", None, 500)],
                                  "source string, lang string, tokens long")
    goal = {"source": {"a": 0.5, "b": 0.5}, "lang": {"x": 0.6, "y": 0.2, None: 0.2}}
    fit = mixing.rake(cells, {k: spark.createDataFrame(list(v.items()), f"{k} string, share double")
                              for k, v in goal.items()}).collect()
    total = sum(r["weight"] for r in fit)
    for column, shares in goal.items():
        for value, share in shares.items():
            assert sum(r["weight"] for r in fit if r[column] == value) / total == pytest.approx(share, rel=2e-3)


def test_mixture_keeps_columns_and_copes_with_odd_rows(docs, none):
    got = mixing.mixed(docs)
    assert got.count() == 11 and got.select("row.*").columns == docs.columns
    assert got.where("rate < 0 or rate > 1 or rate is null").count() == 0
    assert mixing.mixed(none).count() == 0


def test_a_stray_source_does_not_shrink_the_mixture(spark):
    rows = [(i, "word " * 99, "en" if i % 3 else "de", "a" if i % 4 else "b") for i in range(4000)]
    stray = [(4000, "word " * 49, "en", "stray"), (4001, "word", None, None)]
    docs = spark.createDataFrame([*rows, *stray], "doc_id long, text string, lang string, source string")
    got = mixing.mixed(docs).groupBy("source", "lang").agg(
        F.sum(F.col("tokens") * F.col("rate")).alias("drawn"), F.sum("tokens").alias("tokens"), F.max("rate").alias("rate"))
    cells = {(r["source"], r["lang"]): r for r in got.collect()}
    assert cells["stray", "en"]["rate"] == cells[None, None]["rate"] == 1.0
    assert sum(r["drawn"] for r in cells.values()) > 0.8 * sum(r["tokens"] for r in cells.values())
    for at, often, seldom, odds in ((0, "a", "b", 3 ** 0.8), (1, "en", "de", 2 ** 0.9)):
        drawn = {v: sum(r["drawn"] for k, r in cells.items() if k[at] == v) for v in (often, seldom)}
        assert drawn[often] / drawn[seldom] == pytest.approx(odds, rel=5e-3)


def without_repeats(rows: list[tuple], length: int) -> set[tuple]:
    words = [(r[0], re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows]
    first: dict[tuple, int] = {}
    for i, w in words:
        for k in range(len(w) - length + 1):
            key = tuple(w[k:k + length])
            first[key] = min(i, first.get(key, i))
    out = set()
    for i, w in words:
        gone = {k + j for k in range(len(w) - length + 1) if first[tuple(w[k:k + length])] < i for j in range(length)}
        out.add((i, len(w), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


@pytest.mark.parametrize("slice_words", [100, repeats.SLICE_WORDS])
def test_repeats_equal_brute_force(docs, none, rows, slice_words, monkeypatch):
    monkeypatch.setattr(repeats, "SLICE_WORDS", slice_words)
    got = repeats.without_repeats(docs, length=20, windows_per_bucket=1000)
    assert {(r["doc_id"], r["n_words"], r["kept"]) for r in got.collect()} == without_repeats(rows, 20)
    assert got.count() == 11
    assert repeats.without_repeats(none).count() == 0


def test_token_files_round_trip(spark, docs, none, rows, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    plain = Tokenizer.from_file(path)
    token_files.write_token_files(docs, path, str(tmp_path / "files"))
    start = 0
    for row, doc in zip(token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect(),
                        sorted(rows, key=lambda r: r[0]), strict=True):
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc[0], start, len(ids))
        assert ids == [*plain.encode(doc[1] or "", add_special_tokens=False).ids, token_files.END_ID]
        start += len(ids)
    assert token_files.token_table(none, path).count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0, *(2 ** np.arange(30)), 0, 5])
    lengths = token_files.code_lengths(counts, 12)
    assert lengths[0] == 0 and 0 < lengths[1:31].min() and lengths.max() <= 12
    assert sum(2.0 ** -lengths[lengths > 0]) == 1


def test_words_are_encoded_as_in_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    plain, words = Tokenizer.from_file(path), token_files.WordTokenizer(path)
    rng = np.random.default_rng(7)
    parts = ["a", "Bc", " ", " ", "\n", " ", "\x1c", "é", "'s", "12", "!!", "<|endoftext|>", "日本", "\xa0"]
    texts = ["a <|endoftext|> b", *("".join(rng.choice(parts, rng.integers(0, 14))) for _ in range(3000))]
    for got, want in zip(words.encode(texts), plain.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(got, "<u4").tolist() == [*want.ids, token_files.END_ID]


def test_words_that_differ_in_their_marks_share_the_work(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    text, words, encoded = "a thing thing, thing. thing!?\nThing \"thing\" thing\n\nthing it's", token_files.WordTokenizer(path), []
    encode = words.encode_words
    monkeypatch.setattr(words, "encode_words", lambda some: encoded.extend(some) or encode(some))
    want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(words.encode([text])[0], "<u4").tolist() == [*want, token_files.END_ID]
    assert sorted(encoded) == ['"', "it's", "thing", "thing\n\nthing"]


def test_plain_words_need_only_the_merges_of_the_tokenizer():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    plain = ["thing", "Été,", "\"(no)\"", "a1b22", "2024-01-31", "one\ntwo.\n", "ñ\nÿ", "...", "<|x|>", "7"]
    odd = ["it's", "\n", "\nthing", "a\n\nb", "a\tb", "λόγος", "x²", "×", "e\u0301", "'", "日本", "a\u00a0b", "\x1cz"]
    asked = []

    class Counted:
        model = whole.model

        def encode(self, text, **options):
            asked.append(text[1:])
            return whole.encode(text, **options)

    encoder = byte_level.WordEncoder(Counted(), list(range(whole.get_vocab_size())))
    for word in [*plain, *odd]:
        assert encoder.encode(word) == whole.encode(" " + word, add_special_tokens=False).ids, word
    assert asked == odd


def components_of(rows: list[tuple], words: int, percent: int) -> dict[int, int]:
    sets = {}
    for r in rows:
        w = (r[1] or "").lower().split()
        sets[r[0]] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_equal_brute_force(docs, none, rows):
    for words, percent in ((3, 85), (5, 80)):
        got = near_duplicates.near_duplicate_groups(docs, words, percent).collect()
        assert len(got) == 11
        assert {r["doc_id"]: r["component_id"] for r in got} == components_of(rows, words, percent)
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_a_copy_without_id_does_not_part_the_others(spark):
    words = text(9, 80).split()
    near = " ".join([*words[:40], "changed", *words[41:]])
    rows = [(None, " ".join(words)), (3, " ".join(words)), (4, " ".join(words)), (2, near), (None, text(12, 50)), (None, None)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got) == [(0, 0), (0, 0), (0, 2), (2, 2), (3, 2), (4, 2)]


def test_large_families_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 10)
    base, rng = text(6, 100).split(), np.random.default_rng(8)
    rows = []
    for i in range(60):
        words = list(base)
        for at in rng.choice(100, rng.integers(0, 6), replace=False):
            words[at] = f"w{i}x{at}"
        rows.append((i, " ".join(words)))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == components_of(rows, 3, 85)


def test_families_do_not_depend_on_who_leads_a_bucket(spark):
    # Sets 5 and 6 share four bands; the first and last set of each of their buckets are unrelated ones.
    rows = [(1, [1, 2, 10, 11, 5, 12, 13, 14]), (2, [1, 2, 20, 21, 22, 6, 23, 24]),
            (5, [1, 2, 50, 51, 5, 6, 52, 53]), (6, [1, 2, 60, 61, 5, 6, 62, 63]),
            (8, [1, 2, 80, 81, 5, 82, 83, 84]), (9, [1, 2, 90, 91, 92, 6, 93, 94])]
    got = near_duplicates.families(spark.createDataFrame(rows, "doc_id long, bands array<long>"), 4).collect()
    assert {r["doc_id"]: r["family"] for r in got} == {5: 5, 6: 5}


def test_fingerprints_follow_edits(docs, none, rows):
    got = sketches.fingerprint_versions(docs).collect()
    assert len(got) == 11
    order = sorted(rows, key=lambda r: -r[0])
    versions = {r[0]: hashlib.sha256(sketches.edited(r[1] or "", n[1] or "").encode()).hexdigest()
                for r, n in zip(order, order[1:] + order[:1], strict=True)}
    assert all(r["edited_sha256"] == versions[r["doc_id"]] for r in got if r["doc_id"] != 9)
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[0]["fingerprint"] == by_id[2]["fingerprint"] != by_id[1]["fingerprint"]
    assert by_id[5]["near_next"] == 1.0  # both without words
    assert by_id[7]["near_edited"] > 0.5 > by_id[7]["near_next"]
    assert sketches.fingerprint_versions(none).count() == 0


def test_peeling_recovers_every_difference():
    a, b = text(10, 3000), text(10, 2000) + " " + text(11, 900)
    sets = [sketches.paragraph_sets([t]) for t in (a, b)]
    _, digests, signs = sketches.differences(*sets, 1)
    assert set(digests[signs == 1].tolist()) == set(sets[0][1].tolist()) - set(sets[1][1].tolist())
    assert set(digests[signs == -1].tolist()) == set(sets[1][1].tolist()) - set(sets[0][1].tolist())


def test_toxicity_on_held_out_texts(spark):
    # "blorg" and "fnarp" stand for insults; they are made up.
    rows = [(i, text(100 + i, 40) + (" Blorg, " if i % 8 == 0 else " fnarp! " if i % 8 == 4 else " ") + text(900 + i, 20))
            for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string")
    learn = docs.where("doc_id < 400")
    score = toxicity.toxicity(F.col("text"), docs, learn.where("doc_id % 4 = 0"), learn, 0.25)
    got = docs.where("doc_id >= 400").select("doc_id", score.alias("s")).collect()
    right = sum((r["s"] >= 0.3) == (r["doc_id"] % 4 == 0 and r["doc_id"] < 600) for r in got)
    assert right >= 0.97 * len(got)
    assert docs.select(toxicity.toxicity(F.col("text"), docs, learn.limit(0), learn, 0.1).alias("s")).distinct().count() == 1


def test_grades_on_held_out_texts(spark):
    rows = [(i, text(i, 60).upper().replace(" ", "!! ") if i % 8 == 0 else text(i, 60) + (" fnarp" if i % 8 < 3 else ""))
            for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string")
    grade = F.when(F.col("doc_id") % 8 == 0, 0).when(F.col("doc_id") % 8 < 3, 1).otherwise(2)
    ratings = docs.where("doc_id < 400").select("doc_id", grade.cast("int").alias("label"))
    got = docs.where("doc_id between 400 and 599").select(
        "doc_id", quality.graded(F.col("text"), docs, ratings, top=2).alias("x")).select("doc_id", "x.*")
    mean = {r["g"]: r["m"] for r in got.groupBy(grade.alias("g")).agg(F.avg("grade").alias("m")).collect()}
    assert mean[0] < 0.5 < mean[1] < mean[2]
    assert got.where("(chance >= 0.5) <> (doc_id % 8 > 0)").count() <= 6
    everything = docs.select(quality.graded(F.col("text"), docs, ratings.limit(0), top=2)["chance"].alias("c"))
    assert everything.distinct().collect()[0]["c"] == 1.0


def test_private_data(spark):
    # Addresses and numbers are invented; the card number is a public test number.
    filler = [text(50 + i, 12) for i in range(140)]
    rows = [(i, f"{filler[i]} captain zorblax writes to zor@ship.example.org or +1 (555) 010-9999 {filler[i + 1]}")
            for i in range(5)]
    rows += [(10 + i, f"{filler[10 + i]} writes to {filler[11 + i]}") for i in range(20)]
    rows += [(50 + i, filler[30 + i]) for i in range(100)]
    rows += [(40, "é 4111 1111 1111 1111, 4111 1111 1111 1112 and 10.0.0.256 10.0.0.255 7zorblax"), (41, None), (42, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    got = {r["doc_id"]: r for r in private_data.private_spans(docs).collect()}
    assert len(got) == len(rows)
    assert [(s["kind"], s["start"], s["end"]) for s in got[40]["spans"]] == [("ip", 57, 67), ("card", 2, 21)] or \
        [s["value"] for s in got[40]["spans"]] == ["10.0.0.255", "4111 1111 1111 1111"]
    assert [s["kind"] for s in got[0]["spans"]] == ["email", "phone"]
    assert "zorblax" in {s["value"] for s in got[0]["terms"]}
    assert "writes" not in {s["value"] for s in got[0]["terms"]} and got[12]["terms"] is None
    for s in [*got[0]["spans"], *got[0]["terms"]]:
        assert rows[0][1][s["start"]:s["end"]] == s["value"]
    clean = private_data.private_spans(docs).join(docs, "doc_id").where("doc_id = 0").select(
        private_data.sanitised(F.col("text"), F.col("spans")).alias("t")).first()["t"]
    assert "zor@ship" not in clean and "<email>" in clean and "<phone>" in clean
    assert private_data.private_spans(docs.limit(0)).count() == 0


def test_terms_are_read_on_both_sides_of_a_value(spark):
    # Names, addresses and numbers are invented.
    signature = "quirrel\nfrom the\nzor@ship.example.org\n12 34 captain\nzorblax"
    rows = [(i, f"{text(200 + i, 30)}\n{signature}\n{text(300 + i, 30)}") for i in range(5)]
    rows += [(10 + i, f"{text(400 + i, 20)} from the captain") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = private_data.private_spans(docs).where("doc_id < 5").collect()
    assert all({"quirrel", "zorblax"} <= {s["value"] for s in r["terms"]} for r in got)
    assert all({"from", "the", "captain"}.isdisjoint(s["value"] for s in r["terms"]) for r in got)


def test_short_names_and_numbers_can_be_terms(spark):
    # Names, addresses and numbers are invented.
    rows = [(i, f"{text(200 + i, 30)} Kim 48213-7 <zor@ship.example.org> +1 (555) 010-9999 李 {text(300 + i, 30)}")
            for i in range(5)]
    rows += [(10 + i, text(400 + i, 20)) for i in range(100)]
    docs = spark.createDataFrame([*rows, (200, "about 48213-7")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in private_data.private_spans(docs).collect()}
    assert [s["value"] for s in got[0]["terms"]] == ["Kim", "48213-7", "李"]
    assert [s["value"] for s in got[200]["terms"]] == ["48213-7"]


def test_words_near_a_value_are_whole(spark):
    # The addresses are invented.
    rows = [(0, "x" * 9 + " " + "y" * 78 + " a@b.example " + "z" * 78 + " " + "w" * 9),
            (1, "one\n<a@b.example>, two c@d.example"), (2, "é" * 200 + " in a@b.example"), (3, "none")]
    got = private_data.direct_identifiers(spark.createDataFrame(rows, "doc_id long, text string"))
    near = {r["doc_id"]: [set(n) for n in r["near"]] for r in got.collect()}
    assert near == {0: [{"y" * 78, "z" * 78}], 1: [{"one", "two", "c@d.example"}, {"one", "<a@b.example>,", "two"}],
                    2: [{"in"}], 3: []}


def test_benchmark_items_are_found(spark, docs, none):
    item, other = text(30, 40), text(31, 25)
    words = item.split()
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, "too short"), (4, None), (2, other)],
                                      "item_id long, text string")
    held = spark.createDataFrame([
        (100, text(32, 500) + "\n" + item.upper() + " " + text(33, 9)), (101, " ".join(words[2:])),
        (102, " ".join(words[:15]) + " " + text(34, 60)), (103, text(35, 3) + " " + other), (104, "too short"), (105, None),
        (106, "far TOO\nshort, too short"), (107, "short too")],
        "doc_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["similarity"]
           for r in decontamination.benchmark_matches(held, benchmark).collect()}
    assert set(got) == {(100, 1), (101, 1), (103, 2), (104, 3), (106, 3)} and got[100, 1] == got[106, 3] == 1.0
    assert decontamination.benchmark_matches(docs, benchmark).count() == 0
    assert decontamination.benchmark_matches(none, benchmark).count() == 0
    assert decontamination.benchmark_matches(held, benchmark.limit(0)).count() == 0


def test_edits_half_an_item_apart_do_not_hide_it(spark):
    words = text(36, 94).split()
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    words[2] = words[47] = "changed"
    held = spark.createDataFrame([(100, " ".join(words))], "doc_id long, text string")
    assert [r["item_id"] for r in decontamination.benchmark_matches(held, benchmark).collect()] == [1]


def test_pipeline_keeps_clean_documents(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, small_dir).count() > 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small_dir).columns == docs.columns


def test_packed_windows_name_only_their_own_documents():
    rng = np.random.default_rng(5)
    hashes = [rng.integers(0, 1 << 63, 3).astype(np.uint64) for _ in range(500)]
    packed = repeats.pack_slice(list(range(500)), hashes, 400)
    assert sum(len(x.as_py()) for x in packed["docs"]) <= 8 * 1500
