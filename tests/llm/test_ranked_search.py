"""Ranked search against scores computed one by one."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from ledgercast.llm import ranked_search as R

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _terms(text):
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in re.findall(TERM, text or "")]


def _expected(docs, items, top):
    read = [(d, Counter(_terms(t))) for d, t in docs]
    n_docs = sum(1 for _, c in read if c)
    total = sum(sum(c.values()) for _, c in read)
    df = Counter(t for _, c in read for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, own in read:
            m = 100 - 25 + (25 * sum(own.values()) * n_docs) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10 ** 9 * own[t]) // (1000 * own[t] + 12 * m))
                        for t in _terms(text) if own[t])
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -s) for rank, (s, _, _, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


def _sample():
    pick = random.Random(4)
    bag = ["a", "The", "the", "Zoë", "ZOË", "x9", "not", "rare1", "rare2", "中文", "q"]
    say = lambda n: pick.choice([" ", ", ", "\n"]).join(pick.choice(bag) for _ in range(n))
    docs = [(k, say(pick.randint(0, 40))) for k in range(150)] + [(200, None), (201, ""), (202, "?!"), (None, "rare1 rare2 x9")]
    docs += [(k + 300, docs[k][1]) for k in range(20)] + [docs[3]]
    items = [(f"i{k}", say(pick.randint(1, 15))) for k in range(12)] + [("i3", "the the the x9"), ("none", "absent"), ("null", None), ("empty", "--")]
    return docs, items


def test_matches_scores_computed_one_by_one(spark):
    docs, items = _sample()
    d = spark.createDataFrame([(*r, 1, "x") for r in docs], "doc_id long, text string, score int, item_id string").repartition(6)
    i = spark.createDataFrame([(*r, 1) for r in items], "item_id string, text string, rank int")
    for pass_terms in (R.PASS_TERMS, 20):
        got = sorted((tuple(r) for r in R.search(d, i, top=7, pass_terms=pass_terms).collect()), key=str)
        assert got == _expected(docs, items, 7)


def test_shared_sums_add_up_with_fewer_additions():
    docs, items = _sample()
    queries = [np.array([zlib.crc32(t.encode()) for t in _terms(x)], dtype=np.uint64) for _, x in items if _terms(x)]
    plan = R.share_sums(queries)
    values = np.arange(1, len(plan.terms) + 1) ** 2
    sums = np.zeros(plan.size, dtype=np.int64)
    sums[:len(values)] = values
    for nodes, a, b in plan.levels:
        sums[nodes] = sums[a] + sums[b]
    want = [values[np.searchsorted(plan.terms, q)].sum() for q in queries]
    assert sums[plan.roots].tolist() == want
    # Sharing leaves fewer additions than adding up every query for itself.
    assert plan.additions < sum(len(q) - 1 for q in queries)


def test_empty_tables(spark):
    docs, items = _sample()
    d, i = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")
    assert R.search(d.where("false"), i).count() == 0
    assert R.search(d, i.where("false")).count() == 0
