"""Token ids in binary shards with constant-time access by document.

A shard is one row of a Parquet table: the raw little-endian ids of consecutive
documents in id order, and an index from document to offset. The index is a
minimal perfect hash: it gives every document of the shard its own slot below
their number, so it stores no keys, only a fingerprint per slot that tells
documents that aren't in the shard.

Shards are written by Spark's own writer to any storage it reaches; a task that
is repeated after a lost executor replaces its shards whole.
"""

from __future__ import annotations

import os
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgercast.llm.words import TextChunk, mix, spread, text_chunks
from ledgercast.session import run_path, ship_package

END_ID = 0
SHARD_IDS = 4 << 20
#: Words whose ids a Python worker remembers.
REMEMBERED = 2 << 20
#: Words that the tokenizer takes as one text.
GROUP = 64
ROOM = 2

SHARD_SCHEMA = ("first_id long, last_id long, n_docs long, n_ids long, id_bytes int, doc_ids array<bigint>, ends array<bigint>,"
                " levels array<bigint>, bits binary, fingerprints binary, entries binary, payload binary")


@dataclass
class PerfectHash:
    """Minimal perfect hash over distinct 64-bit keys.

    Each level hashes the keys left over to ``ROOM`` times as many bits and sets
    those that exactly one key hits; the others go on to the next level. A key's
    slot is the number of set bits before its own.
    """

    levels: list[int]
    bits: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, bits = [], []
        while len(keys):
            size = ROOM * len(keys)
            at = cls._places(keys, len(levels), size)
            hits = np.bincount(at, minlength=size)
            levels.append(size)
            bits.append(hits == 1)
            keys = keys[hits[at] > 1]
        return cls(levels, np.concatenate(bits) if bits else np.zeros(0, dtype=bool))

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys ^ mix(np.full(1, level + 1, dtype=np.uint64))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; for other keys any slot, or -1."""
        before = np.concatenate([[0], np.cumsum(self.bits)])
        out, left, start = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.levels):
            at = start + self._places(keys[left], level, size)
            hit = self.bits[at]
            out[left[hit]] = before[at[hit]]
            left, start = left[~hit], start + size
        return out


def document_keys(doc_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit keys and 32-bit fingerprints of ids; null has a key of its own."""
    ids = doc_ids.cast(pa.int64())
    keys = mix(ids.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64) + np.uint64(0x5851F42D4C957F2D))
    keys[ids.is_null().to_numpy(zero_copy_only=False)] = np.uint64(0x2545F4914F6CDD1D)
    return keys, (mix(keys + np.uint64(1)) >> np.uint64(32)).astype(np.uint32)


@dataclass
class WordIds:
    """Ids of words seen by this worker, so that the tokenizer splits each only once."""

    tokenizer: object
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.uint64))
    places: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.uint32))
    bounds: np.ndarray = field(default_factory=lambda: np.zeros(1, dtype=np.int64))

    def encode(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a chunk, and the texts' bounds among them.

        Texts are cut where white space begins. The tokenizer's own splitting
        rule always cuts there, so the parts have the same ids as the whole.
        """
        edges = np.flatnonzero(self._cuts(chunk))
        if len(edges) < 2:
            return self.ids[:0], np.zeros(len(chunk.offsets), dtype=np.int64)
        hashes, example, of = np.unique(chunk.span_hashes(edges[:-1], edges[1:], fold_case=False),
                                        return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self.keys, self.places, self.ids, self.bounds = self.keys[:0], self.places[:0], self.ids[:0], self.bounds[:1]
        new = np.flatnonzero(~self._known(hashes))
        if len(new):
            data, starts, ends = chunk.data.tobytes(), edges[example[new]].tolist(), edges[example[new] + 1].tolist()
            flat, lengths = self._split([data[a:b] for a, b in zip(starts, ends)])
            self.ids = np.concatenate([self.ids, flat])
            keys = np.concatenate([self.keys, hashes[new]])
            places = np.concatenate([self.places, len(self.bounds) - 1 + np.arange(len(new))])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(lengths)])
            order = np.argsort(keys, kind="stable")
            self.keys, self.places = keys[order], places[order]
        ids, bounds = spread(self.ids, self.bounds, self.places[np.searchsorted(self.keys, hashes)][of])
        return ids, bounds[np.searchsorted(edges, chunk.offsets)]

    def _split(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of several words, one after the other, and how many each has.

        Many words go to the tokenizer as one text, each followed by a special
        token, which never joins with its neighbours and so shows where words end.
        """
        marks = [(t.content.encode(), i) for i, t in self.tokenizer.get_added_tokens_decoder().items()
                 if t.special and not (t.single_word or t.lstrip or t.rstrip)]
        mark, mark_id = marks[0] if marks else (b"", -1)
        together = bool(mark) and not any(mark in word for word in words)
        texts = ([b"".join([part for word in words[at:at + GROUP] for part in (word, mark)]) for at in range(0, len(words), GROUP)]
                 if together else words)
        found = [np.array(e.ids, dtype=np.uint32) for e in self.tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False)]
        flat = np.concatenate(found)
        if not together:
            return flat, np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        ends = np.flatnonzero(flat == mark_id)
        return np.delete(flat, ends), np.diff(ends, prepend=-1) - 1

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(hashes), dtype=bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)] == hashes

    @staticmethod
    def _cuts(chunk: TextChunk) -> np.ndarray:
        """Where a text begins, or ASCII white space after anything but white space of any kind."""
        data = chunk.data
        white = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        cuts = np.zeros(len(data) + 1, dtype=bool)
        cuts[1:-1] = white[1:] & ~white[:-1]
        wide = np.flatnonzero(cuts[:-1] & np.concatenate([[False], data[:-1] >= 0x80]))
        second, third = data[np.maximum(wide - 2, 0)], data[np.maximum(wide - 3, 0)]
        maybe_white = (second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3) & np.isin(second, [0x80, 0x81, 0x9A]))
        cuts[wide[maybe_white]] = False
        cuts[chunk.offsets] = True
        return cuts


_words: dict[int, WordIds] = {}


def _words_of(definition: str) -> WordIds:
    key = zlib.crc32(definition.encode())
    if key not in _words:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        _words[key] = WordIds(Tokenizer.from_str(definition))
    return _words[key]


def _shard(doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray, id_bytes: int) -> pa.RecordBatch:
    """One shard row. Repeated ids share a slot, which holds the first of their rows and how many they are."""
    keys, prints = document_keys(doc_ids)
    keys, first, n_rows = np.unique(keys, return_index=True, return_counts=True)
    index = PerfectHash.build(keys)
    slots = index.slots(keys)
    fingerprints, entries = np.zeros(len(keys), dtype=np.uint32), np.zeros((len(keys), 2), dtype=np.uint32)
    fingerprints[slots] = prints[first]
    entries[slots] = np.stack([first, n_rows], axis=1)
    one = lambda values, kind: pa.array([values], type=kind)
    longs = pa.list_(pa.int64())
    known = doc_ids.drop_null()
    return pa.RecordBatch.from_arrays(
        [one(known[0].as_py() if len(known) else None, pa.int64()), one(known[-1].as_py() if len(known) else None, pa.int64()),
         one(len(doc_ids), pa.int64()), one(len(ids), pa.int64()), one(id_bytes, pa.int32()),
         pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids), one(ends, longs), one(index.levels, longs),
         one(np.packbits(index.bits).tobytes(), pa.binary()), one(fingerprints.tobytes(), pa.binary()),
         one(entries.tobytes(), pa.binary()), one(ids.astype(f"<u{id_bytes}").tobytes(), pa.binary())],
        names=[part.split()[0] for part in SHARD_SCHEMA.split(", ")])


def _write(definition: str, shard_ids: int, id_bytes: int):
    def run(batches):
        words = _words_of(definition)
        held, size = [], 0

        def flush():
            ends = np.cumsum(np.concatenate([np.diff(b) for _, _, b in held]))
            docs = pa.chunked_array([d for d, _, _ in held]).combine_chunks()
            return _shard(docs, np.concatenate([i for _, i, _ in held]), ends, id_bytes)

        for chunk in text_chunks(batches):
            ids, bounds = words.encode(chunk)
            ids = np.insert(ids, bounds[1:], END_ID)
            bounds = bounds + np.arange(len(bounds))
            held.append((chunk.rows.column("doc_id").cast(pa.int64()), ids, bounds))
            size += len(ids)
            if size >= shard_ids:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()
    return run


def write_shards(docs: DataFrame, path: str, tokenizer_file: str | None = None, shard_ids: int = SHARD_IDS) -> DataFrame:
    """Tokenize every whole text, end each with id 0, and write all ids in ``doc_id`` order.

    Needs ``doc_id`` and ``text``; other columns are ignored. Null texts count as
    empty and hold the end id alone; null ids come first. Rows that repeat an id
    are all stored, one after the other. ``tokenizer_file`` is a JSON file of the
    tokenizers library with a byte-level splitting rule, read by the driver only;
    it defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR``
    names. Special tokens spelled out in a text get their own ids, as in the
    tokenizer's own encoding. Returns the shards as read back, ``shard`` numbering them in order.
    """
    from tokenizers import Tokenizer
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    id_bytes = 2 if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else 4
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_write(definition, shard_ids, id_bytes), SHARD_SCHEMA)
     .withColumn("shard", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(path))
    return spark.read.parquet(path)


def _lookup(wanted: list | None):
    """Find documents in each shard through its index: those listed, or all of its own."""
    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(name)[row]
                own = get("doc_ids").values
                docs = own.unique() if wanted is None else pa.array(wanted, pa.int64())
                levels = get("levels").as_py()
                index = PerfectHash(levels, np.unpackbits(np.frombuffer(get("bits").as_buffer(), np.uint8), count=sum(levels)).astype(bool))
                keys, prints = document_keys(docs)
                slots = index.slots(keys)
                found = np.flatnonzero((slots >= 0) & (np.frombuffer(get("fingerprints").as_buffer(), np.uint32)[slots] == prints))
                entries = np.frombuffer(get("entries").as_buffer(), np.uint32).reshape(-1, 2)[slots[found]].astype(np.int64)
                rows = np.repeat(entries[:, 0], entries[:, 1])
                rows += np.arange(len(rows)) - np.repeat(np.cumsum(entries[:, 1]) - entries[:, 1], entries[:, 1])
                ends = np.concatenate([[0], get("ends").values.to_numpy()])
                payload = np.frombuffer(get("payload").as_buffer(), f"<u{get('id_bytes').as_py()}")
                yield (get("shard").as_py(), docs.take(pa.array(np.repeat(found, entries[:, 1]))), ends[rows], ends[rows + 1], payload)
    return run


def read_documents(shards: DataFrame, doc_ids: list[int]) -> DataFrame:
    """Ids of some documents (``doc_id``, ``ids``), read only from the shards whose id range can hold them."""
    def run(batches):
        for _, docs, starts, ends, payload in _lookup(doc_ids)(batches):
            yield pa.RecordBatch.from_arrays(
                [docs, pa.array([payload[a:b].astype(np.int32) for a, b in zip(starts, ends)], pa.list_(pa.int32()))], names=["doc_id", "ids"])
    ship_package(shards.sparkSession)
    near = F.lit(False)
    for i in doc_ids:
        near = near | ((F.col("first_id") <= i) & (F.col("last_id") >= i))
    return shards.where(near).mapInArrow(run, "doc_id long, ids array<int>")


def _sums(batches):
    for shard, docs, starts, ends, payload in _lookup(None)(batches):
        wide = payload.astype("<u4")
        sums = [zlib.crc32(wide[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(docs), shard)), docs, pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
            names=["shard", "doc_id", "offset", "n_tokens", "ids_crc32"])


def token_offsets(shards: DataFrame) -> DataFrame:
    """Place and checksum of every document's ids, looked up in the shards' indexes.

    Returns one row per stored document: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers), ``shard`` and ``offset``.
    """
    ship_package(shards.sparkSession)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    found = shards.drop("first_id", "last_id", "n_docs", "n_ids").mapInArrow(
        _sums, "shard long, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return found.join(bases, "shard").select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32", "shard", "offset")


def tokenize_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents and read their places back."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return token_offsets(write_shards(docs, run_path(spark, "token-shards")))
