"""Katz backoff language model: counts, discounts, backoff weights and text scores.

The model predicts each token from those before it, by default from two. Every
text is its words (A to Z in lower case) and one end token; the first word
follows an end token, and nothing before that one counts.

* Counts above zero are discounted by Good-Turing estimates (``discounts``).
* A history keeps back the discounted mass plus one event, and its backoff
  weight spreads exactly that mass over the words never seen after it, in
  proportion to their lower-order probability. So each history's probabilities
  sum to one, with all unknown words counted as one word.
* A token's probability is found recursively: the n-gram's own if it was
  counted, else the history's weight times the probability after a history
  shorter by one token. All parts of a counted n-gram are counted too, so the
  weights of all orders come from the counts in one step.

Distribution: texts are packed in chunks. A chunk sends each distinct n-gram
once, with its count, to the partition that owns the n-gram's hash, and gets
the corpus total back. N-grams that are frequent in the corpus therefore cost
one entry per chunk, and no table is broadcast or held whole anywhere. The
totals are stored as tables partitioned by order, and every stage reads tables
already written, so a lost executor costs one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.llm.words import TextChunk, mix, text_chunks
from ledgercast.session import free_shuffles, run_path, ship_package

END = np.uint64(0x5EED0F7E87000001)
DISCOUNTED = 5
KEY_BYTES = 5
WORD = 1
# Probabilities to be added up across chunks travel as whole multiples of this, so their sum doesn't depend on the order.
GRAIN = 2.0 ** -48

CHUNK_SCHEMA = "doc_ids array<bigint>, training array<boolean>, ends array<bigint>, text binary"
ENTRY_SCHEMA = "level int, part int, chunk long, keys binary, amounts binary, open binary"
TOTAL_SCHEMA = "level int, part int, chunk long, keys binary, amounts binary, open binary, first binary, profile array<bigint>"
STEP_SCHEMA = ("level int, part int, chunk long, keys binary, amounts binary, freed binary, lower binary, asked binary, doc_ids array<bigint>,"
               " training array<boolean>, tokens array<bigint>, known array<bigint>, base array<double>,"
               " score array<double>, open_rows binary, open_slots binary")
SCORE_SCHEMA = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
                " base_score double, score double")


def discounts(seen: list[int]) -> np.ndarray:
    """Factor for each count 0 to 6 and above, from the numbers of n-grams seen once, twice, ... six times.

    Good-Turing estimates apply to counts up to five. Where the numbers are too
    small for an estimate between zero and one, half a count is taken off.
    """
    top = DISCOUNTED
    out = np.ones(top + 2)
    shared = (top + 1) * seen[top] / seen[0] if seen[0] else 1.0
    for r in range(1, top + 1):
        ratio = (r + 1) * seen[r] / (r * seen[r - 1]) if seen[r - 1] else 0.0
        factor = (ratio - shared) / (1 - shared) if shared < 1 else 0.0
        out[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return out


def _planes(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of 8-byte values, byte by byte, so that equal high bytes compress.

    Compressed here, since shuffle files are otherwise written without entropy coding.
    """
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes())


def _values(planes: bytes, width: int, kind: type) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(planes), dtype=np.uint8).reshape(width, -1)
    out = np.zeros((columns.shape[1], 8), dtype=np.uint8)
    out[:, :width] = columns.T
    return out.reshape(-1).view(kind)


def _counts(values: np.ndarray) -> bytes:
    """Whole numbers in as many bytes each as the largest needs; that number comes first."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + _planes(values.astype(np.uint64), width)


def _counted(packed: bytes) -> np.ndarray:
    return _values(packed[1:], packed[0], np.uint64).astype(np.float64)


def _coded(values: np.ndarray) -> tuple[bytes, bytes]:
    """Values that repeat a lot: the different ones, and which of them stands where."""
    kinds, which = np.unique(values, return_inverse=True)
    return kinds.tobytes(), _counts(which)


def _bits(flags: np.ndarray) -> bytes:
    return zstandard.compress(np.packbits(flags).tobytes())


def _flags(packed: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(zstandard.decompress(packed), np.uint8), count=n).astype(bool)


def _cut(keys: np.ndarray, bits: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Sorted keys by owning partition (their leading bits): partition, slice, and the keys without those bits."""
    edges = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
    edges = [0, *edges, len(keys)]
    short = (keys << np.uint64(bits)) >> np.uint64(64 - 8 * KEY_BYTES)
    for part, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        if b > a:
            yield part, a, b, _planes(np.diff(short[a:b], prepend=np.uint64(0)), KEY_BYTES)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)


_ENTRY = pa.schema([("level", pa.int32()), ("part", pa.int32()), ("chunk", pa.int64()),
                    ("keys", pa.binary()), ("amounts", pa.binary()), ("open", pa.binary())])
_TOTAL = pa.schema([*_ENTRY, ("first", pa.binary()), ("profile", pa.list_(pa.int64()))])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one, so that a task holds one chunk's values beside the batch."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def _pack(chunk_bytes: int):
    def run(batches):
        for chunk in text_chunks(batches, chunk_bytes=chunk_bytes):
            rows = chunk.rows
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [one(rows.column("doc_id").cast(pa.int64())), one(rows.column("training")),
                 one(pa.array(chunk.offsets[1:], pa.int64())), pa.array([zstandard.compress(chunk.data.tobytes())], pa.binary())],
                names=["doc_ids", "training", "ends", "text"])
    return run


class _Grams(NamedTuple):
    """A chunk's distinct n-grams of one order.

    ``of`` has the n-gram that ends at each token, -1 where the text has too few
    before it. ``history`` and ``shorter`` point to the n-grams of the order below
    that lack the last and the first token.
    """

    keys: np.ndarray
    of: np.ndarray
    history: np.ndarray | None = None
    shorter: np.ndarray | None = None


class _Tokens:
    """The token sequence of a packed chunk with its distinct n-grams of every order."""

    def __init__(self, row: dict, order: int):
        data = np.frombuffer(zstandard.decompress(row["text"]), dtype=np.uint8)
        chunk = TextChunk(None, data, np.array([0, *row["ends"]], dtype=np.int64))
        starts, ends, bounds = chunk.word_spans()
        n_docs = len(bounds) - 1
        doc = np.repeat(np.arange(n_docs), np.diff(bounds))
        tokens = np.full(len(starts) + n_docs, END, dtype=np.uint64)
        tokens[np.arange(len(starts)) + doc] = chunk.span_hashes(starts, ends)
        self.bounds = bounds + np.arange(n_docs + 1)
        self.doc = np.repeat(np.arange(n_docs), np.diff(self.bounds))
        self.training = np.array(row["training"], dtype=bool)[self.doc]
        self.grams = [_Grams(*np.unique(tokens, return_inverse=True))]
        place, codes = np.arange(len(tokens)) - self.bounds[self.doc], tokens
        for n in range(2, order + 1):
            codes = mix(np.concatenate([[END], codes[:-1]]) * np.uint64(0xC2B2AE3D27D4EB4F) + tokens)
            at = np.flatnonzero(place >= n - 2)
            keys, example, which = np.unique(codes[at], return_index=True, return_inverse=True)
            of = np.full(len(tokens), -1)
            of[at] = which
            # The chunk's first token has -1 before it: the last token, which is an end token as well.
            below = self.grams[-1].of
            self.grams.append(_Grams(keys, of, below[at[example] - 1], below[at[example]]))


def _count(bits: int, level: int):
    """List each chunk's distinct n-grams of ``level`` tokens with their counts, by owning partition."""
    def run(batches):
        for row in _rows(batches):
            t = _Tokens(row, level)
            grams = t.grams[-1]
            learned, others = (np.bincount(grams.of[(grams.of >= 0) & rows], minlength=len(grams.keys))
                               for rows in (t.training, ~t.training))
            yield _batch([(level, part, row["chunk"], short, _counts(learned[a:b]), _bits(others[a:b] > 0))
                          for part, a, b, short in _cut(grams.keys, bits)], _ENTRY)
    return run


def _add_up(with_model: bool):
    """Corpus totals of one partition's keys: its profile, a reply per chunk and, ``with_model``, its counted n-grams.

    A reply marks the keys whose first listed chunk it goes to, so that sums
    over all distinct n-grams count each once. It also marks as open the counted
    keys that occur in texts not learned from: only after those can an n-gram be
    missing, so no other history needs a weight.
    """
    def run(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["chunk"])
        level, part = rows[0]["level"], rows[0]["part"]
        deltas = [_values(r["keys"], KEY_BYTES, np.uint64) for r in rows]
        sizes = np.cumsum([0, *map(len, deltas)])
        keys, first, of = np.unique(np.concatenate([np.cumsum(d, dtype=np.uint64) for d in deltas]),
                                    return_index=True, return_inverse=True)
        totals = np.bincount(of, weights=np.concatenate([_counted(r["amounts"]) for r in rows]), minlength=len(keys))
        is_first = np.zeros(sizes[-1], dtype=bool)
        is_first[first] = True
        counted = totals > 0
        is_open = np.bincount(of[np.concatenate([_flags(r["open"], len(d)) for r, d in zip(rows, deltas)])], minlength=len(keys)) > 0
        is_open &= counted
        profile = [int(counted.sum()), int(totals.sum()),
                   *np.bincount(np.minimum(totals[counted], DISCOUNTED + 2).astype(int), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2].tolist()]
        model = (None, None)
        if with_model:
            model = (_planes(np.diff(keys[counted], prepend=np.uint64(0)), KEY_BYTES), _counts(totals[counted]))
        out = [(level, part, None, *model, None, None, profile)]
        for row, a, b in zip(rows, sizes[:-1], sizes[1:]):
            out.append((level, part, row["chunk"], None, _counts(totals[of[a:b]]), _bits(is_open[of[a:b]]),
                        _bits(is_first[a:b]), None))
        return pa.Table.from_batches([_batch(out, _TOTAL)])
    return run


def _joined(replies: list[dict], level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Totals of a chunk's n-grams of one order, which of them it is the first to list, and which are open."""
    own = sorted((r for r in replies if r["level"] == level), key=lambda r: r["part"])
    totals = [_counted(r["amounts"]) for r in own]
    first, is_open = ([_flags(r[c], len(t)) for r, t in zip(own, totals)] for c in ("first", "open"))
    return (np.concatenate([np.zeros(0), *totals]), np.concatenate([np.zeros(0, dtype=bool), *first]),
            np.concatenate([np.zeros(0, dtype=bool), *is_open]))


_STEP = pa.schema([
    ("level", pa.int32()), ("part", pa.int32()), ("chunk", pa.int64()), ("keys", pa.binary()), ("amounts", pa.binary()), ("freed", pa.binary()),
    ("lower", pa.binary()), ("asked", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("training", pa.list_(pa.bool_())),
    ("tokens", pa.list_(pa.int64())), ("known", pa.list_(pa.int64())), ("base", pa.list_(pa.float64())),
    ("score", pa.list_(pa.float64())), ("open_rows", pa.binary()), ("open_slots", pa.binary())])


def _evaluate(profiles: list[list[int]], bits: int):
    """Score all that needs no backoff weight.

    Emits each open history's part of the sums behind its weight, and one row
    per chunk with the scores so far and the tokens that still wait for weights.
    """
    def run(batches):
        factors = [discounts(p[2:]) for p in profiles]
        kinds, n = profiles[0][:2]
        cut = lambda factor, totals: factor[np.minimum(totals, DISCOUNTED + 1).astype(int)] * totals
        freed_words = sum(r * (1 - factors[0][r]) * profiles[0][1 + r] for r in range(1, DISCOUNTED + 1))
        unknown = (freed_words + 1) / (n + 1)
        for row in _rows(batches):
            t = _Tokens(row, len(profiles))
            words, _, is_open = _joined(row["replies"], WORD)
            own = np.where(words > 0, cut(factors[0], words) / (n + 1), unknown)
            value = np.log10(own)[t.grams[0].of]
            below, sums, waits = words, [], []
            for level, (grams, factor) in enumerate(zip(t.grams[1:], factors[1:]), WORD + 1):
                totals, first, next_open = _joined(row["replies"], level)
                kept = cut(factor, totals)
                mine = first & (totals > 0)
                freed, lower = (np.bincount(grams.history[mine], weights=x[mine], minlength=len(below))
                                for x in (totals - kept, own[grams.shorter]))
                sums.append((is_open, freed, lower))
                at = np.flatnonzero(grams.of >= 0)
                of = grams.of[at]
                found, past = totals[of] > 0, below[grams.history]
                value[at] = np.where(found, np.log10(np.where(totals > 0, kept, 1))[of], value[at]) - np.log10(past + 1)[of]
                settled = np.zeros(len(value), dtype=bool)
                settled[at[found]] = True
                waits = [(tokens[~settled[tokens]], history[~settled[tokens]]) for tokens, history in waits]
                late = ~found & (past > 0)[of]
                waits.append((at[late], grams.history[of[late]]))
                own, below, is_open = kept / (past + 1), totals, next_open
            rows, open_rows, open_slots, n_slots = [], [], [], 0
            for level, (grams, (is_open, freed, lower), (tokens, history)) in enumerate(zip(t.grams, sums, waits), WORD):
                asked = np.bincount(history, minlength=len(grams.keys)) > 0
                # Most chunks repeat a history that others report on; they neither add to its sums nor need its weight.
                which = np.flatnonzero(is_open & ((lower > 0) | asked))
                open_rows.append(t.doc[tokens])
                open_slots.append(n_slots + (np.cumsum(asked) - 1)[history])
                n_slots += int(asked.sum())
                rows += [(level, part, row["chunk"], keys, *_coded(freed[which[a:b]]),
                          _planes(np.rint(lower[which[a:b]] / GRAIN).astype(np.uint64), 7),
                          _bits(asked[which[a:b]]), *[None] * 8)
                         for part, a, b, keys in _cut(grams.keys[which], bits)]
            per_doc = lambda values: np.bincount(t.doc, weights=values, minlength=len(row["doc_ids"]))
            word_of = t.grams[0].of
            rows.append((
                None, None, row["chunk"], *[None] * 5, row["doc_ids"], row["training"], np.diff(t.bounds),
                per_doc((words > 0)[word_of]).astype(np.int64),
                per_doc(np.log10((words + 1) / (n + kinds + 1))[word_of]), per_doc(value),
                *(np.concatenate([np.zeros(0, dtype=np.uint32), *x]).astype(np.uint32).tobytes() for x in (open_rows, open_slots))))
            yield _batch(rows, _STEP)
    return run


def _weigh(table: pa.Table) -> pa.Table:
    """Backoff weights (log10, times the history's count plus one) of the histories each chunk asks for."""
    rows = table.to_pylist()
    keys = [np.cumsum(_values(r["keys"], KEY_BYTES, np.uint64), dtype=np.uint64) for r in rows]
    _, of = np.unique(np.concatenate(keys), return_inverse=True)
    freed = np.bincount(of, weights=np.concatenate([np.frombuffer(r["amounts"])[_counted(r["freed"]).astype(int)] for r in rows]))
    lower = np.bincount(of, weights=np.concatenate([_values(r["lower"], 7, np.uint64) for r in rows])) * GRAIN
    weight = np.log10((freed + 1) / np.maximum(1 - lower, 1e-12))
    out, a = [], 0
    for row, k in zip(rows, keys):
        asked = _flags(row["asked"], len(k))
        out.append((row["level"], row["part"], row["chunk"], weight[of[a:a + len(k)][asked]].tobytes()))
        a += len(k)
    return pa.Table.from_batches([_batch(out, _WEIGHT)])


_WEIGHT = pa.schema([("level", pa.int32()), ("part", pa.int32()), ("chunk", pa.int64()), ("weights", pa.binary())])
_SCORE = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                    ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def _finish(train_tokens: int):
    def run(batches):
        for row in _rows(batches):
            replies = sorted(row["replies"] or [], key=lambda r: (r["level"], r["part"]))
            weights = np.concatenate([np.zeros(0), *(np.frombuffer(r["weights"]) for r in replies)])
            n = len(row["doc_ids"])
            late = np.bincount(np.frombuffer(row["open_rows"], np.uint32), minlength=n,
                               weights=weights[np.frombuffer(row["open_slots"], np.uint32)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip((
                    row["doc_ids"], [not x for x in row["training"]], row["tokens"], row["known"],
                    np.full(n, train_tokens), row["base"], np.array(row["score"]) + late), _SCORE)], schema=_SCORE)
    return run


def _with_replies(chunks: DataFrame, replies: DataFrame) -> DataFrame:
    """Each chunk with all replies to it, as many as it has owning partitions; null if it asked for nothing."""
    fields = [c for c in replies.columns if c != "chunk"]
    return chunks.join(replies.groupBy("chunk").agg(F.collect_list(F.struct(*fields)).alias("replies")), "chunk", "left")


def katz_scores(docs: DataFrame, training: Column, path: str | None = None, chunk_bytes: int = 4 << 20,
                order: int = 3) -> DataFrame:
    """Learn a backoff model from the rows where ``training`` holds, and score every row.

    Needs the columns ``doc_id`` and ``text``; others are ignored. Returns one
    row per input row: ``doc_id``, ``held_out`` (not learned from), ``n_tokens``
    (words and the end token), ``n_known`` (tokens counted in training),
    ``train_tokens``, ``base_score`` (log10 probability under add-one single
    token counts) and ``score`` (under this model). Null texts are empty, so
    they hold the end token alone; null in ``training`` counts as not learned
    from. Repeated rows count and are scored each. With nothing to learn from,
    every token is unknown and both scores are 0.

    ``order`` is the length of the longest n-grams: 3 predicts a token from the
    two before it. ``path`` receives the tables ``chunks``, ``counts`` (the
    model's n-grams by ``level``, their length) and ``steps``. By default a new
    folder of the run holds them, with the totals that scores need but no n-grams.
    ``chunk_bytes`` bounds a task's working set; raise it with the corpus, as
    chunks times partitions grows with the square of the number of chunks.
    """
    spark: SparkSession = docs.sparkSession
    ship_package(spark)
    # Scoring reads totals only by the replies to the chunks; the n-grams themselves are for whoever named a place for them.
    with_model = path is not None
    path = path or run_path(spark, "katz")

    def save(df: DataFrame, name: str) -> None:
        df.write.option("compression", "zstd").parquet(f"{path}/{name}")

    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    save(rows.mapInArrow(_pack(chunk_bytes), CHUNK_SCHEMA).withColumn("chunk", F.monotonically_increasing_id()), "chunks")
    chunks = spark.read.parquet(f"{path}/chunks")
    n_chunks = chunks.count()
    if not n_chunks:
        return spark.createDataFrame([], SCORE_SCHEMA)
    bits = (n_chunks - 1).bit_length()

    # One order after the other, so that the disk holds the shuffle files of one only.
    for level in range(WORD, order + 1):
        save(chunks.select("chunk", "training", "ends", "text").mapInArrow(_count(bits, level), ENTRY_SCHEMA)
             .groupBy("level", "part").applyInArrow(_add_up(with_model), TOTAL_SCHEMA).drop("level"), f"counts/level={level}")
        free_shuffles(spark)
    counts = spark.read.schema(TOTAL_SCHEMA).parquet(f"{path}/counts")
    found = {r["level"]: [r[f"p{i}"] for i in range(DISCOUNTED + 3)] for r in counts.where("chunk is null")
                .groupBy("level").agg(*[F.sum(F.col("profile")[i]).alias(f"p{i}") for i in range(DISCOUNTED + 3)]).collect()}

    profiles = [found.get(level, [0] * (DISCOUNTED + 3)) for level in range(WORD, order + 1)]
    replies = counts.where("chunk is not null").select("chunk", "level", "part", "amounts", "open", "first")
    save(_with_replies(chunks, replies).mapInArrow(_evaluate(profiles, bits), STEP_SCHEMA), "steps")
    free_shuffles(spark)
    steps = spark.read.parquet(f"{path}/steps")
    weights = (steps.where("part is not null").select("level", "part", "chunk", "keys", "amounts", "freed", "lower", "asked")
               .groupBy("level", "part").applyInArrow(_weigh, "level int, part int, chunk long, weights binary"))
    partial = steps.where("part is null").select(
        "chunk", "doc_ids", "training", "tokens", "known", "base", "score", "open_rows", "open_slots")
    return _with_replies(partial, weights).mapInArrow(_finish(profiles[0][1]), SCORE_SCHEMA)


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents with a model learned from six sevenths of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return katz_scores(docs, F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 != 2)
