"""SentencePiece encoding and decoding by Viterbi search over a double-array trie.

The vocabulary comes from a SentencePiece model file. A text becomes the sequence
of pieces with the greatest sum of log probabilities. A file of merge rules has
ranks in their place, which can't be added up; then the probabilities are
estimated from how often the texts use each piece (``fit_scores``). Characters
that no piece covers become one byte piece for each of their bytes. Spaces are
part of pieces (the marker U+2581 in the file), and one is put before the text;
decoding drops it again, so every text comes back as it was.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.llm.words import TextChunk, spread, text_chunks
from ledgercast.session import run_path, ship_package

MARKER = "▁"
UNKNOWN_PENALTY = 10.0
BLOCK = 1 << 15
SPACE = 0x20
#: Rounds of encoding and counting that piece probabilities are estimated in.
ROUNDS = 3


@dataclass
class PieceModel:
    """Pieces as a double-array trie over bytes: from state ``s``, byte ``b`` leads to ``base[s] + b`` if ``check`` there is ``s``."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    spelling: np.ndarray
    spelling_bounds: np.ndarray
    alone: np.ndarray
    splits_at_space: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read pieces and scores from a SentencePiece model with byte pieces."""
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        spelling, scores, byte_ids, words = [], [], np.zeros(256, dtype=np.int32), {}
        for i in range(model.get_piece_size()):
            text = model.id_to_piece(i)
            scores.append(model.get_score(i))
            if model.is_byte(i):
                byte_ids[int(text[3:5], 16)] = i
                spelling.append(bytes([int(text[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                spelling.append(b"")
            else:
                spelling.append(text.replace(MARKER, " ").encode())
                words[spelling[-1]] = i
        return cls.build(words, spelling, np.array(scores), byte_ids)

    @classmethod
    def build(cls, words: dict[bytes, int], spelling: list[bytes], scores: np.ndarray, byte_ids: np.ndarray) -> PieceModel:
        """Lay the trie of ``words`` out in arrays.

        A node's children go to the first of 32 offsets from the lowest free cell
        on where all fit, else behind all cells in use.
        """
        tree: dict = {}
        for word, i in words.items():
            node = tree
            for byte in word:
                node = node.setdefault(byte, {})
            node[-1] = i
        base, check, piece = {0: 0}, {0: 0}, {}
        free, top, todo = 1, 1, [(0, tree)]
        while todo:
            state, node = todo.pop()
            piece[state] = node.pop(-1, -1)
            if not node:
                continue
            while free in check:
                free += 1
            least = min(node)
            start = max(1, free - least)
            at = next((x for x in range(start, start + 32) if not any(x + b in check for b in node)), max(1, top - least))
            base[state] = at
            for byte, child in node.items():
                check[at + byte] = state
                todo.append((at + byte, child))
            top = max(top, at + max(node) + 1)
        size = top + 256
        tables = []
        for cells, empty in ((base, 0), (check, -1), (piece, -1)):
            tables.append(np.full(size, empty, dtype=np.int64))
            tables[-1][list(cells)] = list(cells.values())
        base, check, piece = tables
        joined = set().union(*(set(w) for w in words if len(w) > 1)) if words else set()
        crossing = any(b" " in w.lstrip(b" ") for w in words)
        return cls(base, check, piece, scores, byte_ids,
                   np.frombuffer(b"".join(spelling), dtype=np.uint8), np.cumsum([0, *map(len, spelling)]),
                   np.array([b not in joined and b < 0x80 for b in range(256)]), not crossing)

    @property
    def has_ranks(self) -> bool:
        """Whether the scores are merge ranks, which are whole numbers, and not log probabilities."""
        return bool((self.scores == np.round(self.scores)).all())

    def with_counts(self, counts: np.ndarray) -> PieceModel:
        """The same pieces with log probabilities from their counts, each raised by one."""
        pieces = self.piece[self.piece >= 0]
        scores = np.zeros(len(self.scores))
        scores[pieces] = np.log((counts[pieces] + 1) / (counts[pieces].sum() + len(pieces)))
        return replace(self, scores=scores)

    def encode_parts(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best pieces of several byte strings ``data[bounds[i]:bounds[i + 1]]``, and their bounds.

        All strings of a block advance together: step i extends, in every string,
        the best path that ends at byte i by each piece that starts there.
        """
        lengths = np.diff(bounds)
        by_length = np.argsort(lengths, kind="stable")
        runs, sizes, at = [], np.zeros(len(lengths), dtype=np.int64), 0
        while at < len(by_length):
            upto = at + 1 + int(np.searchsorted(lengths[by_length[at + 1:at + BLOCK]], 2 * lengths[by_length[at]] + 8, side="right"))
            block = by_length[at:upto]
            ids, sizes[block] = self._viterbi(data, bounds[block], lengths[block])
            runs.append(ids)
            at = upto
        flat = np.concatenate(runs) if runs else np.zeros(0, dtype=np.int32)
        edges = np.concatenate([[0], np.cumsum(sizes[by_length])])
        back = np.empty(len(by_length), dtype=np.int64)
        back[by_length] = np.arange(len(by_length))
        return spread(flat, edges, back)

    def _viterbi(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, width = len(starts), int(lengths.max(initial=0))
        best = np.full((width + 1, n), -np.inf)
        best[0] = 0
        came, via = np.zeros((width + 1, n), dtype=np.int32), np.full((width + 1, n), -1, dtype=np.int32)
        unknown = self.scores.min(initial=0) - UNKNOWN_PENALTY

        def offer(to, rows, score, start, piece):
            better = score > best[to, rows]
            to, rows = (to if np.isscalar(to) else to[better]), rows[better]
            best[to, rows] = score[better]
            came[to, rows] = start
            via[to, rows] = piece if np.isscalar(piece) else piece[better]

        for start in range(width):
            rows = np.flatnonzero((best[start] > -np.inf) & (lengths > start))
            if not len(rows):
                continue
            lead = data[starts[rows] + start]
            span = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            offer(np.minimum(start + span, lengths[rows]), rows, best[start, rows] + unknown, start, -1)
            state = np.zeros(len(rows), dtype=np.int64)
            for end in range(start, width):
                inside = lengths[rows] > end
                rows, state = rows[inside], state[inside]
                step = self.base[state] + data[starts[rows] + end]
                known = (self.check[step] == state) & (step > 0)
                rows, state = rows[known], step[known]
                if not len(rows):
                    break
                piece = self.piece[state]
                whole = piece >= 0
                offer(end + 1, rows[whole], best[start, rows[whole]] + self.scores[piece[whole]], start, piece[whole])
        ids, owner = [], []
        rows, at = np.arange(n), lengths.copy()
        while len(rows := rows[at[rows] > 0]):
            here, piece = at[rows], via[at[rows], rows]
            before = came[here, rows]
            last = np.where(piece >= 0, piece, self.byte_ids[data[starts[rows] + here - 1]])
            ids.append(last)
            owner.append(rows)
            split = (piece < 0) & (here - 1 > before)
            came[here[split] - 1, rows[split]] = before[split]
            via[here[split] - 1, rows[split]] = -1
            at[rows] = np.where(split, here - 1, before)
        if not ids:
            return np.zeros(0, dtype=np.int32), np.zeros(n, dtype=np.int64)
        owner = np.concatenate(owner[::-1])
        order = np.argsort(owner, kind="stable")
        return np.concatenate(ids[::-1])[order].astype(np.int32), np.bincount(owner, minlength=n)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of several id sequences without the space put before each, and their bounds."""
        data, edges = spread(self.spelling, self.spelling_bounds, ids)
        edges = edges[bounds]
        first = edges[:-1][np.diff(edges) > 0]
        return np.delete(data, first), edges - np.searchsorted(first, edges)


def _parts(model: PieceModel, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Put a space before each text and cut the chunk where no piece crosses.

    Returns the bounds of all parts, the distinct parts with their bounds, and
    which of these each part is.
    """
    filled = np.flatnonzero(np.diff(chunk.offsets))
    chunk.data = np.insert(chunk.data, chunk.offsets[filled], SPACE)
    chunk.offsets = chunk.offsets + np.searchsorted(filled, np.arange(len(chunk.offsets)))
    data = chunk.data
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[chunk.offsets] = True
    if model.splits_at_space:
        cut[1:-1] |= (data[1:] == SPACE) & (data[:-1] != SPACE)
    alone = model.alone[data]
    cut[:-1] |= alone
    cut[1:] |= alone
    edges = np.flatnonzero(cut)
    parts = chunk.span_hashes(edges[:-1], edges[1:], fold_case=False)
    _, example, of = np.unique(parts, return_index=True, return_inverse=True)
    return edges, *spread(data, edges, example), of


def _strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


def _count_parts(model: PieceModel):
    def run(batches):
        for chunk in text_chunks(batches):
            _, distinct, bounds, of = _parts(model, chunk)
            yield pa.RecordBatch.from_arrays(
                [_strings(distinct, bounds), pa.array(np.bincount(of, minlength=len(bounds) - 1), pa.int64())], names=["part", "n"])
    return run


def _count_pieces(model: PieceModel):
    def run(batches):
        counts = np.zeros(len(model.scores))
        for chunk in text_chunks(batches, column="part"):
            ids, bounds = model.encode_parts(chunk.data, chunk.offsets)
            counts += np.bincount(ids, weights=np.repeat(chunk.rows.column("n").to_numpy(), np.diff(bounds)), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used].astype(np.int64))], names=["piece", "n"])
    return run


def fit_scores(docs: DataFrame, model: PieceModel, rounds: int = ROUNDS) -> PieceModel:
    """Estimate the pieces' log probabilities from all texts.

    The first round takes all pieces as equally likely, so each word is cut in as
    few as possible; every round counts the pieces of the best cuts and takes
    their shares as the next probabilities. Rounds go over the distinct words
    with their counts and bring one number per piece to the driver.
    """
    path = run_path(docs.sparkSession, "words")
    (docs.select("text").mapInArrow(_count_parts(model), "part string, n long")
     .groupBy("part").agg(F.sum("n").alias("n")).write.parquet(path))
    words = docs.sparkSession.read.parquet(path)
    counts = np.zeros(len(model.scores))
    for _ in range(rounds):
        model = model.with_counts(counts)
        found = words.mapInArrow(_count_pieces(model), "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()
        counts = np.zeros(len(model.scores))
        counts[[r["piece"] for r in found]] = [r["n"] for r in found]
    return model.with_counts(counts)


def _encode(model: PieceModel):
    def run(batches):
        for chunk in text_chunks(batches):
            edges, distinct, distinct_bounds, of = _parts(model, chunk)
            ids, id_bounds = model.encode_parts(distinct, distinct_bounds)
            ids, id_bounds = spread(ids, id_bounds, of)
            bounds = id_bounds[np.searchsorted(edges, chunk.offsets)] if len(chunk.data) else np.zeros(len(chunk.offsets), dtype=np.int64)
            text, text_bounds = model.decode(ids, bounds)
            yield pa.RecordBatch.from_arrays(
                [chunk.rows.column("doc_id").cast(pa.int64()), pa.array(np.diff(bounds)),
                 pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32))),
                 _strings(text, text_bounds)],
                names=["doc_id", "n_pieces", "piece_ids", "decoded"])
    return run


def encode(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encode every whole text and decode it again.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``n_pieces``, ``piece_ids`` and ``decoded`` (the
    text that the ids spell). Null and empty texts have no pieces and decode
    to an empty text. ``model_file`` is read by the driver only; it defaults to
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names. Each
    distinct word of a batch is searched once. If the file has merge ranks, the
    pieces' probabilities are estimated from ``docs``.
    """
    ship_package(docs.sparkSession)
    model = PieceModel.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    if model.has_ranks:
        model = fit_scores(docs, model)
    return docs.select("doc_id", "text").mapInArrow(
        _encode(model), "doc_id long, n_pieces long, piece_ids array<int>, decoded string")


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pieces of all documents."""
    return encode(spark.read.parquet(f"{tables}/documents.parquet"))
