"""Terms that disclose an entity, against a count over all documents in plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerlake.llm import private_data


def test_rare_addresses_share_the_evidence_of_their_host(spark):
    # Firms, people and addresses are invented.  Each address occurs once, in texts so short that all words are near.
    rng = random.Random(3)
    texts = [" ".join(rng.sample("of and the by with near from on off up".split(), 3)) for _ in range(300)]
    owners = {}
    for i in range(24):
        firm = ("zorbix", "quenta", "marlo")[i % 3]
        owners[i] = {f"p{i}@{firm}.example", f"@{firm}.example", f"p{i}@"}
        texts[i] += f" {firm.title()} p{i}@{firm}.example " + rng.choice(["sales", "press"])
    texts[30:34] = ["Marlo again"] * 4
    texts[40:60] = ["Quenta"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    with_term = Counter(w for t in texts for w in set(t.split()))
    with_value = Counter(v for vs in owners.values() for v in vs)
    both: dict = defaultdict(int)
    for i, vs in owners.items():
        for w in set(texts[i].split()):
            if "@" not in w:
                for v in vs:
                    both[w, v] += 1
    want = {}
    for (w, v), n in both.items():
        given = n / with_term[w]
        if n >= private_data.MIN_DOCUMENTS and given >= private_data.GENERALISE_FROM and (
                math.log2(given * len(texts) / with_value[v]) >= private_data.MIN_BITS - 1e-9):
            want[w] = want.get(w, False) or given >= private_data.REMOVE_FROM

    found = private_data.direct_identifiers(docs)
    got = {r["term"]: r["removed"] for r in private_data.revealing_terms(docs, found, len(texts)).collect()}
    assert got == want == {"Zorbix": True, "Marlo": False}
    spans = private_data.private_spans(docs).where("doc_id = 30").select(F.col("terms.value")).first()[0]
    assert spans == ["Marlo"]
