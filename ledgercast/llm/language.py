"""Language identification with a linear-chain conditional random field.

Every word of a text gets a language, also where languages alternate. Features
of a word are its byte n-grams, its affixes (n-grams at its edges) and the whole
word (a learned lexicon), hashed into one weight table. Learned transitions say
how likely the language changes from word to word, and forward-backward passes
turn both into a probability per word. A document takes the language with the
greatest mean probability over its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.llm.words import TextChunk, mix, spread, text_chunks
from ledgercast.session import ship_package

#: Distinct labelled texts read for training, per language (expected number).
SAMPLE_DOCS = 200
#: Runs of words taken from them, at random and equally many per language, for training sequences.
SAMPLE_RUNS = 6000
NO_LANGUAGE = "und"
FEATURES = 1 << 17
GRAMS = (2, 3)
RUN_WORDS, RUNS = 8, 4
STEPS, RATE, DECAY = 30, 0.3, 1e-4


Features = list[tuple[np.ndarray, np.ndarray]]


def word_features(data: np.ndarray, bounds: np.ndarray) -> Features:
    """Feature numbers of several words given as lower-case bytes, one array with the words' bounds per kind.

    A word is framed by edge marks, so the n-grams that touch a mark are its
    affixes. The last kind is the word as a whole.
    """
    n = len(bounds) - 1
    size = np.diff(bounds) + 2
    edges = np.concatenate([[0], np.cumsum(size)])
    framed = np.full(edges[-1], 1, dtype=np.uint64)
    framed[np.arange(len(data)) + np.repeat(2 * np.arange(n) + 1, np.diff(bounds))] = data
    number = lambda code: (mix(code) % np.uint64(FEATURES)).astype(np.int64)
    code, found = framed, []
    for k in range(1, max(GRAMS)):
        code = code[:-1] * np.uint64(257) + framed[k:]
        inside = np.ones(len(code), dtype=bool)
        for back in range(1, k + 1):
            inside[edges[1:-1] - back] = False
        if k + 1 in GRAMS:
            found.append((number(code[inside]), edges - k * np.arange(n + 1)))
    return found


class ChunkWords:
    """The words of a chunk of texts: which distinct word each is, and the distinct words' features."""

    def __init__(self, chunk: TextChunk):
        starts, ends, self.bounds = chunk.word_spans()
        hashes, example, self.word_of = np.unique(chunk.span_hashes(starts, ends), return_index=True, return_inverse=True)
        if not len(hashes):
            self.features = []
            return
        data = np.where((chunk.data >= 65) & (chunk.data <= 90), chunk.data + 32, chunk.data).astype(np.uint8)
        flat = np.stack([starts[example], ends[example]], axis=1).reshape(-1)
        text, edges = spread(data, np.append(flat, len(data)), np.arange(0, len(flat), 2))
        self.features = word_features(text, edges)
        self.features.append(((hashes % np.uint64(FEATURES)).astype(np.int64), np.arange(len(hashes) + 1)))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Summed feature weights of each distinct word."""
        return sum((np.add.reduceat(weights[features], bounds[:-1], axis=0) for features, bounds in self.features),
                   np.zeros((0 if not self.features else 1, weights.shape[1]), dtype=weights.dtype))


def word_probabilities(word_scores: np.ndarray, word_of: np.ndarray, bounds: np.ndarray, transitions: np.ndarray,
                       with_pairs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every label at every word by forward and backward passes, and the summed pair probabilities.

    Sequences advance together, longest first: all first words lie side by
    side, then all second words, and so on.
    """
    labels = transitions.shape[0]
    pairs = np.zeros((labels, labels))
    if not len(word_of):
        return np.zeros((0, labels)), pairs
    lengths = np.diff(bounds)
    rank = np.empty(len(lengths), dtype=np.int64)
    rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max()), side="right")
    edges = np.concatenate([[0], np.cumsum(active)])
    place = edges[np.arange(len(word_of)) - np.repeat(bounds[:-1], lengths)] + np.repeat(rank, lengths)
    local = np.empty((len(word_of), labels), dtype=np.float32)
    local[place] = np.exp(word_scores - word_scores.max(axis=1, keepdims=True)).astype(np.float32)[word_of]
    move, add = np.exp(transitions).astype(np.float32), np.ones((labels, labels), dtype=np.float32)
    forward = np.empty_like(local)
    state, edges = None, edges.tolist()
    for a, b in zip(edges[:-1], edges[1:]):
        state = local[a:b] if state is None else (state[:b - a] @ move) * local[a:b]
        state = np.divide(state, state @ add, out=forward[a:b])
    joint = forward.copy()
    ahead = None
    for t in range(len(edges) - 3, -1, -1):
        a, b, c = edges[t:t + 3]
        coming = local[b:c].copy()
        if ahead is not None:
            coming[:len(ahead)] *= ahead
        ahead = coming @ move.T
        if with_pairs:
            mass = (forward[a:a + c - b] * ahead).sum(axis=1, keepdims=True)
            pairs += move * ((forward[a:a + c - b] / mass).T @ coming)
        ahead /= ahead @ add
        joint[a:a + c - b] *= ahead
    joint /= joint @ add
    return joint[place], pairs


@dataclass
class LanguageModel:
    """Weights of the features and of the changes between languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], languages: list[str], seed: int = 0) -> LanguageModel:
        """Fit by gradient ascent on the likelihood of code-switched sequences.

        Sequences join short runs of words from randomly chosen training texts,
        so that changes of language occur in them. A text shorter than a run is
        one run. Each language gives equally many runs, if need be some repeatedly.
        """
        names = sorted(set(languages))
        chunk = next(text_chunks(iter([pa.record_batch({"text": pa.array(texts)})]), chunk_bytes=1 << 40))
        words = ChunkWords(chunk)
        label = np.searchsorted(names, languages)
        k = len(names)
        model = cls(names, np.zeros((FEATURES, k), dtype=np.float32), np.zeros((k, k)))
        if not len(words.word_of):
            return model
        runs = np.concatenate([np.arange(a, max(a, b - RUN_WORDS) + 1, RUN_WORDS)
                               for a, b in zip(words.bounds[:-1], words.bounds[1:]) if b > a])
        owner = np.repeat(label, np.diff(words.bounds))
        text_end = np.repeat(words.bounds[1:], np.diff(words.bounds))
        random = np.random.RandomState(seed)
        by_language = [random.permutation(runs[owner[runs] == j]) for j in np.unique(owner[runs])]
        share = min(max(SAMPLE_RUNS // len(by_language), 1), max(map(len, by_language)))
        runs = random.permutation(np.concatenate([np.resize(own, share) for own in by_language]))
        sizes = np.minimum(text_end[runs] - runs, RUN_WORDS)
        edges = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(edges[-1]) + np.repeat(runs - edges[:-1], sizes)
        used, word_of = np.unique(words.word_of[at], return_inverse=True)
        words.features = [spread(features, edges, used) for features, edges in words.features]
        truth = owner[at]
        bounds = np.append(edges[:-1:RUNS], len(at))
        inner = np.ones(len(at), dtype=bool)
        inner[bounds[1:] - 1] = False
        here = np.flatnonzero(inner)
        seen_pairs = np.bincount(truth[here] * k + truth[here + 1], minlength=k * k).reshape(k, k)
        pace, pair_pace = np.full((FEATURES, k), 1e-8), np.full((k, k), 1e-8)
        for _ in range(STEPS):
            found, pairs = word_probabilities(words.scores(model.weights), word_of, bounds, model.transitions, with_pairs=True)
            miss = -found
            miss[np.arange(len(at)), truth] += 1
            slope = -DECAY * model.weights
            for j in range(k):
                by_word = np.bincount(word_of, weights=miss[:, j], minlength=len(used)) / len(at)
                for features, edges in words.features:
                    slope[:, j] += np.bincount(features, weights=np.repeat(by_word, np.diff(edges)), minlength=FEATURES)
            pace += slope ** 2
            model.weights += RATE * slope / np.sqrt(pace)
            slope = (seen_pairs - pairs) / len(at)
            pair_pace += slope ** 2
            model.transitions += RATE * slope / np.sqrt(pair_pace)
        return model

    def judge(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language number, its mean word probability and the words' clarity for each text (0 where there are no words).

        Clarity is the mean over the words of each word's greatest probability,
        whichever language has it.
        """
        words = ChunkWords(chunk)
        found, _ = word_probabilities(words.scores(self.weights), words.word_of, words.bounds, self.transitions)
        found = np.concatenate([found, found.max(axis=1, keepdims=True)], axis=1)
        sums = np.concatenate([np.zeros((1, found.shape[1])), np.cumsum(found, axis=0, dtype=np.float64)])
        mean = (sums[words.bounds[1:]] - sums[words.bounds[:-1]]) / np.maximum(np.diff(words.bounds), 1)[:, None]
        mean, clarity = np.clip(mean[:, :-1], 0, 1), np.clip(mean[:, -1], 0, 1)
        return mean.argmax(axis=1), mean.max(axis=1), clarity


def training_texts(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame | None:
    """About ``sample_docs`` distinct texts of each language (``lang``, ``text``); None if no row has a language.

    Texts are chosen by their hash, so reruns agree, and copies count once.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not counts:
        return None
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_docs / max(n, 1)))])
    return labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < shares[F.col("lang")] * (1 << 30)).distinct()


def learn(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel | None:
    """Fit a model on about ``sample_docs`` texts of each language; None if no row has a language."""
    texts = training_texts(docs, sample_docs)
    rows = sorted((r["lang"], r["text"]) for r in texts.collect()) if texts is not None else []
    return LanguageModel.fit([t for _, t in rows], [lang for lang, _ in rows]) if rows else None


def _predict(model: LanguageModel):
    def run(batches):
        for chunk in text_chunks(batches):
            which, score, _ = model.judge(chunk)
            readable = chunk.rows.column("readable").to_numpy(zero_copy_only=False).astype(bool)
            names = np.where(readable, np.array(model.languages, dtype=object)[which], NO_LANGUAGE)
            yield pa.RecordBatch.from_arrays(
                [chunk.rows.column("doc_id").cast(pa.int64()), chunk.rows.column("held_out"), pa.array(names, pa.string()),
                 pa.array(np.where(readable, score, 0.0))], names=["doc_id", "held_out", "lang_pred", "score"])
    return run


def identify(docs: DataFrame, held_out: Column, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Predict the language of every whole text from its words alone.

    Needs ``doc_id``, ``text`` and ``lang``; other columns are ignored. Learns
    from a bounded sample of the rows with a ``lang`` where ``held_out`` is
    false. Returns one row per input row: ``doc_id``, ``held_out``,
    ``lang_pred`` (``und``, with score 0, if the text is null or has no letters,
    or nothing could be learned) and ``score`` (0 to 1).
    """
    ship_package(docs.sparkSession)
    rows = docs.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = learn(rows.where("not held_out"), sample_docs)
    rows = rows.select("doc_id", "text", "held_out", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("readable"))
    if model is None:
        return rows.select("doc_id", "held_out", F.lit(NO_LANGUAGE).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(_predict(model), "doc_id long, held_out boolean, lang_pred string, score double")


def keep_identified(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The documents whose words each have a clear language, in their own columns.

    Texts without letters go, and those where the words' greatest probabilities
    have a mean below ``least_score``. A text may hold several languages. Learns from all rows with a ``lang``; without
    any, every text with letters stays.
    """
    ship_package(docs.sparkSession)
    model = learn(docs)
    readable = docs.where(F.col("text").rlike(r"\p{L}"))
    if model is None:
        return readable

    def run(batches):
        for chunk in text_chunks(batches):
            _, _, clarity = model.judge(chunk)
            yield chunk.rows.filter(pa.array(clarity >= least_score))
    return readable.mapInArrow(run, readable.schema)


def fifth_held_out() -> Column:
    """Whether a document is in the fifth, by a checksum of its id, that a model doesn't learn from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def identify_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Languages of all documents, learned from four fifths of them."""
    return identify(spark.read.parquet(f"{tables}/documents.parquet"), fifth_held_out())
