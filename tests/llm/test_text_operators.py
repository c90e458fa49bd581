"""The text operators against brute-force versions, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgercast.llm import (exact_dedup, katz, language, mixing, pieces, quality, sharding,
                            site_lines, token_shards)
from ledgercast.llm.words import text_chunks

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"
BASE = " ".join(f"word{i}" for i in range(80))
TEXTS = [BASE, BASE, BASE.replace("word7 ", "other "), BASE.upper(), "short text", "short text", "", None, " \n\t ",
         "one", "café au lait ▁ <|endoftext|> 漢字  x", "a b c a b c a b c\nline\nline\n", " ".join(f"new{i}" for i in range(3000)),
         "###", "die und der ist nicht"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 4}" if i % 5 else None, 0, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None, None)], SCHEMA)


def test_backoff_model_is_stored_where_a_place_is_named(spark, docs, tmp_path, monkeypatch):
    own, named = str(tmp_path / "own"), str(tmp_path / "named")
    monkeypatch.setattr(katz, "run_path", lambda *_: own)
    scores = [sorted(map(str, katz.katz_scores(docs, F.col("doc_id") % 3 != 0, path).collect())) for path in (None, named)]
    assert scores[0] == scores[1]
    ngrams = [spark.read.parquet(f"{path}/counts").where("chunk is null and keys is not null").count() for path in (own, named)]
    assert ngrams[0] == 0 < ngrams[1]


@pytest.mark.parametrize("order", [None, 2, 4])
def test_backoff_model_equals_direct_computation(spark, order):
    texts = {1: "a b a b c", 2: "A b d", 3: "b b a", 4: "a b a x", 5: "c d", 6: "b a b d a b", 7: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r for r in katz.katz_scores(
        docs, F.col("doc_id") < 4, chunk_bytes=8, **({"order": order} if order else {})).collect()}
    order = order or 3
    seqs = {i: (None, *t.lower().split(), None) for i, t in texts.items()}
    grams = [Counter(s[i - n + 1:i + 1] for s in map(seqs.get, (1, 2, 3)) for i in range(max(1, n - 1), len(s)))
             for n in range(1, order + 1)]
    factor = [katz.discounts([sum(n == k for n in c.values()) for k in range(1, 7)]) for c in grams]
    words, total = grams[0], sum(grams[0].values())
    cut = lambda f, n: f[min(n, 6)] * n
    rest = (total - sum(cut(factor[0], n) for n in words.values()) + 1) / (total + 1)

    def probability(h, w):
        if not h:
            return cut(factor[0], words[w,]) / (total + 1) if (w,) in words else rest
        past = grams[len(h) - 1][h]
        if not past:
            return probability(h[1:], w)
        seen = {g[-1]: n for g, n in grams[len(h)].items() if g[:-1] == h}
        if w in seen:
            return cut(factor[len(h)], seen[w]) / (past + 1)
        left = 1 - sum(cut(factor[len(h)], n) for n in seen.values()) / (past + 1)
        return left / (1 - sum(probability(h[1:], x) for x in seen)) * probability(h[1:], w)

    for h in [g for c in grams[:-1] for g in c if len(g) == 1 or g[-1] is not None]:
        assert math.isclose(sum(probability(h, w) for w in [*(w for w, in words), "unknown"]), 1)
    for i, s in seqs.items():
        want = sum(math.log10(probability(s[max(0, at - order + 1):at], s[at])) for at in range(1, len(s)))
        assert math.isclose(got[i]["score"], want, rel_tol=1e-9)
        base = sum(math.log10((words[w,] + 1) / (total + len(words) + 1)) for w in s[1:])
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9)


def test_exact_groups(docs):
    for keep, pick in (("largest", max), ("smallest", min)):
        rows = exact_dedup.exact_groups(docs, keep).where("doc_id is not null").collect()
        for r in rows:
            same = [i for i, t in enumerate(TEXTS) if (t or "") == (TEXTS[r["doc_id"]] or "")]
            assert r["keep_id"] == pick(same) and r["kept"] == (r["doc_id"] == pick(same))
            assert r["text_sha256"] == hashlib.sha256((TEXTS[r["doc_id"]] or "").encode()).hexdigest()
    assert exact_dedup.drop_copies(docs).where("text = 'short text'").count() == 1


def test_shards_are_gapless_and_permutation_is_one_to_one(spark, docs):
    rows = sharding.shard(docs, 3).collect()
    for k in range(3):
        slots = sorted(r["slot"] for r in rows if r["shard"] == k)
        assert slots == list(range(len(slots))) and abs(len(slots) - len(rows) / 3) < 1
    for n in (1, 2, 5, 17, 1001):
        places = [r[0] for r in spark.range(n).select(sharding.permuted(F.col("id"), n, seed=3)).collect()]
        assert sorted(places) == list(range(n))


def test_text_measures(docs):
    for r in quality.text_measures(docs).where("doc_id is not null").collect():
        text = TEXTS[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))


def test_token_shards_hold_the_tokenizer_s_ids(spark, docs, tmp_path):
    import os
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    shards = token_shards.write_shards(docs, str(tmp_path / "s"), shard_ids=500)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}
    for r in token_shards.token_offsets(shards).where("doc_id is not null").collect():
        assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["doc_id"]], "<u4"))
    got = token_shards.read_documents(shards, [4, 10, 99]).collect()
    assert sorted((r["doc_id"], r["ids"]) for r in got) == [(4, ids[4]), (4, ids[4]), (10, ids[10])]


def test_pieces_round_trip_and_best_score():
    words = {b"a": 0, b"b": 1, b"ab": 2, b" ": 3, b" a": 4, b"bab": 5}
    scores = np.array([-1, -1, -1.5, -1, -1.2, -1.1, *[0] * 256])
    spelling = [*words, *(bytes([b]) for b in range(256))]
    model = pieces.PieceModel.build(words, spelling, scores, np.arange(6, 262))

    def best(data):
        out = [0.0] + [-math.inf] * len(data)
        for end in range(1, len(data) + 1):
            for start in range(end):
                if data[start:end] in words:
                    out[end] = max(out[end], out[start] + scores[words[data[start:end]]])
        return out[-1]

    texts = [b" abab", b"babab", b"a", b" a b ab", b"bbabbab"]
    ids, bounds = model.encode_parts(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
        assert b"".join(spelling[i] for i in ids[a:b]) == text
        assert math.isclose(scores[ids[a:b]].sum(), best(text))


def test_pieces_decode_to_the_text(docs):
    for r in pieces.encode(docs).where("doc_id is not null").collect():
        assert r["decoded"] == (TEXTS[r["doc_id"]] or "")


def test_frequent_words_are_one_piece(spark):
    docs = spark.createDataFrame([(i, "the international") for i in range(3)], "doc_id long, text string")
    assert {r["n_pieces"] for r in pieces.encode(docs).collect()} == {2}


def test_language_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.identify(docs, language.fifth_held_out()).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_short_texts_is_learned():
    # Made-up titles of three words beside long texts.
    long_text, titles = "the quick brown fox jumps over lazy dogs " * 200, ["der schnelle fuchs", "ein brauner hund", "über faule katzen"]
    model = language.LanguageModel.fit([long_text] * 20 + titles, ["en"] * 20 + ["de"] * 3)
    chunk = next(text_chunks(iter([pa.record_batch({"text": [*titles, "quick brown dogs"]})])))
    assert [model.languages[i] for i in model.judge(chunk)[0]] == ["de", "de", "de", "en"]


def test_clear_text_in_three_languages_is_kept(spark):
    # Made-up texts.
    texts = {"en": "the quick brown fox jumps over lazy dogs", "de": "der schnelle braune fuchs springt über faule hunde",
             "fr": "le renard brun rapide saute par dessus les chiens"}
    rows = [(i, text, lang) for i in range(20) for lang, text in texts.items()] + [(99, " ".join(texts.values()), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.keep_identified(docs).where("doc_id = 99").count() == 1


def test_copies_of_a_training_text_count_once(spark):
    docs = spark.range(2000).selectExpr("'en' as lang", "if(id % 2 = 0, 'same text', 'other text') as text")
    assert language.training_texts(docs, sample_docs=50).count() == 2


def test_ranges_hold_equally_many_rows(spark):
    rows = spark.range(20_000).selectExpr("if(id % 3 = 0, 1.0D, 0.1D) as weight", "(pmod(xxhash64(id), 1000000) + 0.5D) / 1000000 as u")
    rows = mixing.in_ranges(rows.withColumn("key", F.pow("u", 1 / F.col("weight"))), range_rows=1000)
    sizes = [r["count"] for r in rows.groupBy("range").count().collect()]
    assert len(sizes) == 20 and max(sizes) < 1300


def test_mix_meets_its_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = mixing.mix(docs).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max("size").alias("most"), F.max("source_size").alias("size")).collect()
    assert math.isclose(sum(r["target"] for r in rows), sum(r["size"] for r in rows), rel_tol=1e-9)
    assert all(abs(r["taken"] - r["target"]) <= r["most"] / 2 + 1 and r["target"] <= 3 * r["size"] + 1e-6 for r in rows)


def test_site_lines(spark):
    pages = [(i, f"http://x.org/{i}", f"<nav>menu</nav><p>own {i}</p><script>no()</script>") for i in range(4)]
    pages += [(9, "http://y.org/", "<p>menu</p>"), (10, None, "<p>menu</p>"), (11, "http://x.org/n", None)]
    rows = {r["page_id"]: r for r in site_lines.drop_site_lines(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [rows[i]["text"] for i in (0, 9, 10, 11)] == ["own 0", "menu", "menu", ""] and rows[0]["n_dropped"] == 1


@pytest.mark.parametrize("parts", [1, 7, 1000])
def test_site_lines_equal_direct_count(spark, parts):
    import random
    dice = random.Random(5)
    pages = []
    for i in range(120):
        host = dice.choice(["big.org"] * 6 + ["mid.org", "small.org", None])
        lines = [dice.choice(["menu", "footer", "ad", f"own {i}", f"topic {i % 9}"]) for _ in range(dice.randrange(8))]
        pages.append((i, host and f"http://{host}/{i}", "".join(f"<p>{x}</p>" for x in lines), "x", -1, lines, host))
    pages += [pages[3], pages[3]]
    hosts = Counter(p[6] for p in pages)
    carriers = Counter((p[6], line) for p in pages for line in set(p[5]))
    want = Counter()
    for i, _, _, _, _, lines, host in pages:
        left = [x for x in lines if host is None or carriers[host, x] < 3 or carriers[host, x] <= 0.3 * hosts[host]]
        want[i, len(lines), len(lines) - len(left), "\n".join(left)] += 1
    rows = spark.createDataFrame([p[:5] for p in pages], "page_id long, url string, html string, host string, part int")
    got = site_lines.drop_site_lines(rows, parts=parts).collect()
    assert Counter((r.page_id, r.n_lines, r.n_dropped, r.text) for r in got) == want
    assert site_lines.drop_site_lines(rows.limit(0), parts=parts).count() == 0


def test_exact_duplicates_match_sql(spark, odd):
    from oracle import assert_same
    assert_same(exact_dedup.exact_duplicates(spark, odd), exact_dedup.EXACT_DUPLICATES_SQL, odd)


def test_digest_runs_are_merged_in_sorted_order(spark):
    from ledgercast.llm.exact_dedup import merge_runs
    rows = [(k % 7, hashlib.sha256(bytes([k * 37 % 11, k % 2])).digest(), 2, None if k % 5 == 0 else k) for k in range(3000)]
    digests = spark.createDataFrame(rows, "run long, digest binary, n_bytes int, doc_id long").repartition(9)
    merged = merge_runs(digests, 40, "largest", fan_in=3)
    want = {}
    for _, digest, _, doc in rows:
        best, n = want.get(digest, (None, 0))
        want[digest] = (doc if best is None or (doc or 0) > best else best, n + 1)
    assert {bytes(r.digest): (r.keep_id, r.copies) for r in merged.collect()} == want and merged.count() == len(want)
    plan = merged._jdf.queryExecution().sparkPlan().toString()
    # The runs as read and those of each round are sorted before they are merged.
    assert plan.count("Sort [") == plan.count("MapInArrow") == 5 and "HashAggregate" not in plan


def test_mixed_rows_come_out_as_often_as_the_mix_takes_them(spark):
    texts = ["one two three", "one two three", None, "", "four five", "six"]
    rows = [(k % 4, texts[k % 6], "ab"[k % 2], k, "y", 2, "z") for k in range(40)] + [(None, "seven eight", None, 1, "y", 2, "z")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, text_key int, _id string, _copies int, row string")
    chosen, out = mixing.mix(docs), mixing.mixed(docs)
    assert out.columns == docs.columns
    want = {(r.doc_id, r.source): r.n for r in chosen.where("copies > 0").groupBy("doc_id", "source").agg(F.sum("copies").alias("n")).collect()}
    got = {(r.doc_id, r.source): r["count"] for r in out.groupBy("doc_id", "source").count().collect()}
    assert got == want


def test_pipeline_on_odd_rows(spark, odd, tmp_path):
    import corpus_pipeline
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    docs.unionByName(docs.limit(30)).withColumn("text_key", F.lit("x")).withColumn("_id", F.lit(1)).write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert 0 < out.count() and "doc_id" in out.columns


def test_mixed_rows_move_once(spark, docs):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = mixing.mixed(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The rows' branch is the join's first; what it reads comes before the second branch.
    branch = plan[plan.index("SortMergeJoin"):plan.index("FileScan")]
    assert branch.count("Exchange") == 1
