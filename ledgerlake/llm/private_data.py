"""Personal data in texts: direct identifiers, and the terms that give them away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Other words can
disclose the same person: a term is as revealing as the corpus makes it.  If most
documents with the term also hold one address nearby, the term tells the address, and
removing the address alone protects nobody.  Most values occur once, which proves
nothing, so evidence is pooled: a value stands for itself and for the entities that it
shares with others, such as the domain of an address.  For an entity v and a term t,

    P(v | t) = documents with v near t / documents with t,
    bits     = log2(P(v | t) / P(v)).

Terms beyond both limits are generalised, or removed if they almost name the value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import documents, stored
from ledgerlake.operators.joins import checked_broadcast

# Each pattern matches what its plain form matches.  Possessive runs that may only begin
# where a run begins (or where the last match ended) keep long runs linear.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SIGNS = {"email": "@", "phone": "+"}
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
SPACES = r"[\x20\x09-\x0D]+"
SPAN = "struct<kind: string, start: bigint, end: bigint, value: string>"

# A term is read within so many characters of a protected value.
NEAR_CHARS = 80
MIN_DOCUMENTS = 3
MIN_BITS = 4.0
GENERALISE_FROM = 0.5
REMOVE_FROM = 0.9


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Every second digit from the right counts double, less 9 if above 9; the sum ends in 0."""
    places = F.sequence(F.lit(1), F.length(number))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(number), place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    n = F.length(digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"),
        "card": F.when(n.between(13, 19), passes_luhn(digits(value))).otherwise(False),
        "phone": n.between(9, 15),
    }[kind]


def check_of(kind: str) -> Callable[[Column], Column]:
    return lambda span: is_valid(kind, span["value"])


def placed(between: Column, values: Column, kind: Column | str) -> Column:
    """Spans of the ``values`` that a pattern found, from the texts ``between`` them.

    A span has kind, start, end (code points, end exclusive) and value.
    """
    kind = F.lit(kind) if isinstance(kind, str) else kind
    steps = F.zip_with(between, values, lambda a, b: F.struct(a.alias("before"), b.alias("value")))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(done: Column, step: Column) -> Column:
        begin = done["at"] + F.length(step["before"])
        end = begin + F.coalesce(F.length(step["value"]), F.lit(0))
        one = F.struct(kind.alias("kind"), begin.alias("start"), end.alias("end"), step["value"].alias("value")).cast(SPAN)
        return F.struct(end.alias("at"), F.when(step["value"].isNull(), done["spans"])
                        .otherwise(F.concat(done["spans"], F.array(one))).alias("spans"))

    return F.aggregate(steps, start, add, lambda done: done["spans"])


def words_near(pieces: Column, span: Column) -> Column:
    """The distinct words that lie within NEAR_CHARS before or after a span.

    ``pieces`` are the text cut every NEAR_CHARS + 1 characters, so each side is read from
    two of them.  What touches the value is part of its mark-up.
    """
    size = NEAR_CHARS + 1

    def piece(place: Column, step: int) -> Column:
        return F.coalesce(F.get(pieces, F.floor(place / size).cast("int") + step), F.lit(""))

    def within(place: Column) -> Column:
        return (place % size).cast("int")

    before = F.concat(F.substr(piece(span["start"], -1), within(span["start"]) + 1),
                      F.left(piece(span["start"], 0), within(span["start"])))
    after = F.concat(F.substr(piece(span["end"], 0), within(span["end"]) + 1),
                     F.left(piece(span["end"], 1), within(span["end"])))

    def whole(side: Column, first: int) -> Column:
        # A side with more than NEAR_CHARS characters ends in a word that reaches further.
        words = F.split(side, SPACES, -1)
        cut = F.when(F.length(side) > NEAR_CHARS, 1).otherwise(0)
        return F.slice(words, F.lit(2) if first else cut + 1, F.greatest(F.size(words) - 1 - cut, F.lit(0)))

    return F.array_remove(F.array_distinct(F.concat(whole(before, 0), whole(after, 1))), "")


def direct_identifiers(docs: DataFrame) -> DataFrame:
    """doc_id, text_id (a hash of the text), the spans of all valid direct identifiers and the words near each."""
    text = F.coalesce(docs["text"], F.lit(""))
    parts = []
    for kind, pattern in KINDS.items():
        likely = text.contains(SIGNS[kind]) if kind in SIGNS else text.rlike("[0-9]")
        parts += [F.when(likely, F.split(text, pattern, -1)).alias(f"between_{kind}"),
                  F.when(likely, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias(f"found_{kind}")]
    found = docs.select(docs["doc_id"], text.alias("text"), F.xxhash64(text).alias("text_id"), *parts)
    spans = [F.when(F.size(f"found_{k}") > 0, F.filter(
        placed(F.col(f"between_{k}"), F.col(f"found_{k}"), k), check_of(k))) for k in KINDS]
    empty = F.array().cast(f"array<{SPAN}>")
    found = found.select("doc_id", "text_id", "text", F.concat(*[F.coalesce(s, empty) for s in spans]).alias("spans"))
    pieces = F.when(F.size("spans") > 0, F.regexp_extract_all("text", F.lit(f"(?s).{{1,{NEAR_CHARS + 1}}}"), F.lit(0)))
    return found.withColumn("pieces", pieces).select(
        "doc_id", "text_id", "spans", F.transform("spans", lambda s: words_near(F.col("pieces"), s)).alias("near"))


def entities(span: Column) -> Column:
    """What a value identifies: itself, and the owner, host, network, issuer or exchange it shares with others."""
    kind, value = span["kind"], span["value"]
    plain = digits(value)
    return F.array_distinct(F.array_compact(F.array(
        value, F.when(kind == "email", F.regexp_extract(value, "@.*", 0)),
        F.when(kind == "email", F.regexp_extract(value, "^[^@]*@", 0)),
        F.when(kind == "ip", F.regexp_extract(value, r"^.*\.", 0)),
        F.when(kind == "card", F.concat(F.lit("card "), F.left(plain, F.lit(6)))),
        F.when(kind == "phone", F.concat(F.lit("+"), F.left(plain, F.length(plain) - 4))))))


def revealing_terms(docs: DataFrame, identified: DataFrame, n_docs: int) -> DataFrame:
    """(term, removed): terms that disclose some protected entity beyond the limits."""
    near = (identified.select("doc_id", F.explode(F.arrays_zip("spans", "near")).alias("s"))
            .select("doc_id", F.explode(entities(F.col("s.spans"))).alias("value"), "s.near")
            .select("doc_id", "value", F.explode("near").alias("term")).distinct())
    # Documents with the term are at least those that have it near any value, which rules
    # common words out before the corpus is searched for the rest.
    anywhere = near.select("doc_id", "term").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("near_any"))
    together = (near.groupBy("value", "term").agg(F.count(F.lit(1)).alias("both"))
                .where(F.col("both") >= MIN_DOCUMENTS).join(anywhere, "term")
                .where(F.col("both") >= GENERALISE_FROM * F.col("near_any")).drop("near_any"))
    values = (identified.select("doc_id", F.explode("spans").alias("span"))
              .select("doc_id", F.explode(entities(F.col("span"))).alias("value")).distinct()
              .groupBy("value").agg(F.count(F.lit(1)).alias("with_value")))
    together = stored(together.join(values, "value"), "disclosures")
    wanted = checked_broadcast(together.select("term").distinct())
    with_term = (docs.select(F.explode(F.array_distinct(F.split("text", SPACES))).alias("term")).join(wanted, "term")
                 .groupBy("term").agg(F.count(F.lit(1)).alias("with_term")))
    given = F.col("both") / F.col("with_term")
    return (together.join(with_term, "term")
            .where((given >= GENERALISE_FROM) & (F.log2(given * n_docs / F.col("with_value")) >= MIN_BITS))
            .groupBy("term").agg(F.max(given >= REMOVE_FROM).alias("removed")))


def term_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """doc_id, text_id and the spans of revealing terms, wherever they stand."""
    text_id = F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_id")
    held = (docs.select("doc_id", text_id, F.explode(F.array_distinct(F.split("text", SPACES))).alias("term"))
            .join(checked_broadcast(terms), "term").groupBy("doc_id", "text_id")
            .agg(F.collect_set(F.struct("term", "removed")).alias("terms")))
    held = stored(held, "revealing")
    escaped = F.transform("terms.term", lambda t: F.regexp_replace(t, r"([\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E])", r"\\$1"))
    pattern = F.concat(F.lit(r"(?<![^\x20\x09-\x0D])(?:"), F.array_join(escaped, "|"), F.lit(r")(?![^\x20\x09-\x0D])"))
    texts = (docs.select("doc_id", text_id, "text").join(checked_broadcast(held), ["doc_id", "text_id"])
             .dropDuplicates(["doc_id", "text_id"]))
    found = texts.select("doc_id", "text_id", "terms", F.split("text", pattern, -1).alias("between"),
                         F.regexp_extract_all("text", pattern, F.lit(0)).alias("found"))
    gone = F.transform(F.filter("terms", lambda t: t["removed"]), lambda t: t["term"])
    return found.select("doc_id", "text_id", F.transform(
        placed(F.col("between"), F.col("found"), "term"), lambda s: s.withField(
            "kind", F.when(F.array_contains(gone, s["value"]), "removed").otherwise("general"))).alias("terms"))


def private_spans(docs: DataFrame) -> DataFrame:
    """All spans to protect: doc_id, text_id, spans (direct identifiers) and terms.

    Spans have kind, start, end and value; terms are of kind general (to be
    generalised) or removed, and stand outside direct identifiers.  Null texts count as empty and have no spans; equal rows get
    equal spans.  Matches that fail their check are dropped and not tried again.
    """
    docs = docs.select("doc_id", "text")
    identified = stored(direct_identifiers(docs), "identifiers")
    terms = stored(revealing_terms(docs, identified, identified.count()), "terms")
    found = identified.drop("near").join(term_spans(docs, terms), ["doc_id", "text_id"], "left")
    return found.withColumn("terms", F.filter("terms", lambda t: ~F.exists(
        "spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span replaced: by its kind in angle brackets, or by nothing if removed."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def put(done: Column, s: Column) -> Column:
        before = F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        mark = F.when(s["kind"] == "removed", "").otherwise(F.concat(F.lit("<"), s["kind"], F.lit(">")))
        return F.when(s["start"] < done["at"], done).otherwise(
            F.struct(s["end"].alias("at"), F.concat(done["out"], before, mark).alias("out")))

    in_order = F.array_sort(spans, lambda a, b: (a["start"] - b["start"]).cast("int"))
    return F.aggregate(in_order, start, put, lambda done: F.concat(
        done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_private_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data, and of the terms that disclose it, in every document."""
    found = private_spans(documents(spark, source_dir))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    base = listed(F.col("spans"))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), F.concat_ws(
        ",", F.nullif(base, F.lit("")), F.nullif(listed(F.array_sort("terms")), F.lit(""))).alias("spans"))
