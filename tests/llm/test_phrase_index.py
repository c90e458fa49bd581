"""Phrase search against a search by hand over small random texts."""

from __future__ import annotations

import hashlib
import random
import re
import tempfile

from pyspark.sql import functions as F

from ledgercast.llm import phrase_index as P


def _words(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def _windows(words, size):
    return [words[k:k + size] for k in range(max(1, len(words) - size + 1))] if words else []


def _expected(docs, items, size):
    out = []
    for doc_id, text in docs:
        own, hit, ids = _words(text), set(), set()
        for item_id, item in items:
            for w in _windows(_words(item), size):
                for at in range(len(own) - len(w) + 1):
                    if own[at:at + len(w)] == w:
                        hit |= set(range(at, at + len(w)))
                        ids.add(str(item_id))
        out.append((doc_id, len(own), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


def _sample():
    pick = random.Random(11)
    say = lambda n: " ".join(pick.choice(["a", "the", "b7", "É", "é", "zug", "Haus", "x,y", "ok."]) for _ in range(n))
    items = [(k, say(pick.randint(3, 12))) for k in range(9)] + [(9, "zug"), (10, None), (11, "!!"), (10, "ok b7 b7"), (3, "É É")]
    docs = [(k, say(pick.randint(0, 60)) + " " + (items[k % 9][1] or "") * (k % 3) + say(5)) for k in range(60)]
    docs += [(0, docs[0][1]), (1, "zug another text"), (100, None), (101, ""), (102, "...")]
    return docs, items


def test_matches_a_search_by_hand(spark):
    docs, items = _sample()
    d = spark.createDataFrame([(*r, "x", 1) for r in docs], "doc_id long, text string, item_id string, position int").repartition(5)
    i = spark.createDataFrame([(*r, 2) for r in items], "item_id long, text string, doc_id int")
    for size in (4, 10):
        got = sorted((tuple(r) for r in P.contamination(d, i, size).collect()), key=str)
        assert got == _expected(docs, items, size)


def test_empty_tables(spark):
    docs, items = _sample()
    d, i = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert P.contamination(d.where("false"), i).count() == 0
    clean = P.contamination(d, i.where("false"))
    assert clean.count() == len(docs) and clean.where("contaminated or n_hit > 0").count() == 0


def test_near_matches(spark):
    docs = [(1, "one x x two three"), (2, "three two one"), (3, "one x x x x x x two three"), (4, "one two"), (5, "two three one one")]
    d = spark.createDataFrame(docs, "doc_id long, text string")
    i = spark.createDataFrame([(7, "one two three")], "item_id long, text string")
    index = P.build_index(d, tempfile.mkdtemp(prefix="index-") + "/i")
    keys = d.select("doc_id", P.document_key().alias("document"))
    for distance in (2, 3, 8):
        want = set()
        rarest = "three"  # "one" has 6 uses, "two" has 5, "three" has 4
        for doc_id, text in docs:
            own = text.split()
            for at, word in enumerate(own):
                if word == rarest and {"one", "two", "three"} <= set(own[max(0, at - distance):at + distance + 1]):
                    want.add((doc_id, at))
        got = P.near_matches(index, i, distance).join(keys, "document").select("doc_id", "position").collect()
        assert {tuple(r) for r in got} == want


def test_runs_without_python_workers(spark):
    d = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    plan = P.contamination(d, d.withColumnRenamed("doc_id", "item_id"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan and "InPandas" not in plan
