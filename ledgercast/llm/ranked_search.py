"""Rank all documents for many queries at once, computing what queries share only once.

A document's score for a query is a sum over the query's terms, and what a term
adds depends on the document alone. Queries with terms in common therefore
share partial sums. Before the search, the largest savings are mined from the
queries: terms that always occur together become one sum, then again and again
the pair of sums that most queries have in common becomes a new one. That gives
a graph whose nodes each add two earlier ones. Tasks go through their documents
in blocks, fill in what each term adds and then follow the graph, level by
level, up to the queries.

Each task keeps the best documents per query and hands on only those.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import heapq
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgercast.llm.words import TextChunk, text_chunks
from ledgercast.session import run_path, ship_package

TOP = 20
#: Terms of the queries that are searched in one pass, which bounds the graph and its memory.
PASS_TERMS = 50_000
#: Partial sums held at once: documents in a block times nodes of the graph.
BLOCK_CELLS = 1 << 22

_TERM = np.ones(256, dtype=bool)
for _low, _high in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
    _TERM[_low:_high + 1] = False


def chunk_terms(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a chunk, A to Z in lower case, and where each row's terms begin and end.

    A term is a run of letters, digits and characters outside ASCII.
    """
    inside = np.concatenate([[False], _TERM[chunk.data], [False]])
    cuts = chunk.offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(chunk.data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a row that ends in a term, before one that starts with one
    starts = np.union1d(np.flatnonzero(inside[1:-1] & ~inside[:-2]), cuts)
    ends = np.union1d(np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1, cuts)
    return chunk.span_hashes(starts, ends), np.searchsorted(starts, chunk.offsets)


@dataclass
class Plan:
    """The graph of partial sums: leaves are terms, each later node adds two earlier ones."""

    terms: np.ndarray                       # sorted hashes; leaf k is the sum of term k alone
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # nodes, and the two that each adds
    size: int                               # leaves and nodes
    roots: np.ndarray                       # the node of each query

    @property
    def additions(self) -> int:
        return sum(len(nodes) for nodes, _, _ in self.levels)


def share_sums(queries: list[np.ndarray]) -> Plan:
    """Plan the sums of several queries, given as arrays of term hashes with repeats; none is empty."""
    terms = np.unique(np.concatenate(queries))
    operands = [Counter(np.searchsorted(terms, q).tolist()) for q in queries]
    parts: list[tuple[int, int]] = []
    users: dict[int, dict[int, int]] = defaultdict(dict)  # operand -> how often each query adds it
    for q, own in enumerate(operands):
        for t, times in own.items():
            users[t][q] = times

    def add(a: int, b: int) -> int:
        parts.append((a, b))
        return len(terms) + len(parts) - 1

    def join(nodes: list[int]) -> int:
        """One node for the sum of several, in a balanced tree."""
        while len(nodes) > 1:
            nodes = [add(nodes[k], nodes[k + 1]) if k + 1 < len(nodes) else nodes[k] for k in range(0, len(nodes), 2)]
        return nodes[0]

    # Terms that the same queries add equally often are one sum everywhere.
    together = defaultdict(list)
    for t in list(users):
        together[tuple(sorted(users[t].items()))].append(t)
    for group in together.values():
        if len(group) > 1:
            node = join(group)
            users[node] = users[group[0]]
            for t in group:
                del users[t]
    operands = [{} for _ in queries]
    for t, own in users.items():
        for q, times in own.items():
            operands[q][t] = times

    # Then the pair that most queries add, until none is shared.
    pairs = Counter()
    for own in operands:
        nodes = sorted(own)
        pairs.update((a, b) for k, a in enumerate(nodes) for b in nodes[k + 1:])
    heap = [(-n, pair) for pair, n in pairs.items() if n > 1]
    heapq.heapify(heap)
    while heap:
        count, (a, b) = heapq.heappop(heap)
        both = [q for q in users.get(a, ()) if q in users.get(b, ())]
        if len(both) < 2:
            continue
        if len(both) < -count:  # used up in part since it was counted
            heapq.heappush(heap, (-len(both), (a, b)))
            continue
        node, met = add(a, b), Counter()
        for q in both:
            own = operands[q]
            times = min(own[a], own[b])
            for t in (a, b):
                own[t] -= times
                users[t][q] = own[t]
                if not own[t]:
                    del own[t], users[t][q]
            met.update(own)
            own[node] = users[node][q] = times
        for other, n in met.items():
            shared = sum(1 for q in users[node] if q in users[other])
            if shared > 1:
                heapq.heappush(heap, (-shared, (min(other, node), max(other, node))))

    roots = []
    for own in operands:
        nodes = []
        for t, times in own.items():
            power, rest = t, times
            while rest:  # repeats by doubling
                if rest & 1:
                    nodes.append(power)
                rest >>= 1
                power = add(power, power) if rest else power
        roots.append(join(nodes))

    depth = np.zeros(len(terms) + len(parts), dtype=np.int64)
    for k, (a, b) in enumerate(parts, len(terms)):
        depth[k] = max(depth[a], depth[b]) + 1
    halves = np.array(parts, dtype=np.int64).reshape(-1, 2)
    levels = []
    for level in range(1, depth.max(initial=0) + 1):
        nodes = np.flatnonzero(depth == level)
        levels.append((nodes, *halves[nodes - len(terms)].T))
    return Plan(terms, levels, len(depth), np.array(roots))


def _counts(terms: np.ndarray):
    """Per row: its number of terms, and the queries' terms in it with their counts."""
    def run(batches):
        for chunk in text_chunks(batches):
            hashes, bounds = chunk_terms(chunk)
            rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            known = terms[at] == hashes
            cells, times = np.unique(rows[known] * len(terms) + at[known], return_counts=True)
            edges = np.searchsorted(cells // len(terms), np.arange(len(bounds))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [chunk.rows.column("doc_id").cast(pa.int64()), pa.array(np.diff(bounds), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(edges), pa.array((cells % len(terms)).astype(np.int32))),
                 pa.ListArray.from_arrays(pa.array(edges), pa.array(times.astype(np.int32)))],
                names=["doc_id", "n", "terms", "times"])
    return run


def _frequencies(size: int):
    def run(batches):
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["term", "df"])
    return run


def _best(query, score, doc, top: int):
    """The rows that are among the first ``top`` of their query: highest score, then lowest id."""
    order = np.lexsort((doc, -score, query))
    query = query[order]
    first = np.searchsorted(query, query, side="left")
    order = order[np.arange(len(order)) - first < top]
    return order


def _search(plan: Plan, weights: np.ndarray, documents: int, total: int, top: int):
    missing = np.iinfo(np.int64).max

    def run(batches):
        step = max(1, BLOCK_CELLS // plan.size)
        query, score, doc = (np.zeros(0, dtype=np.int64) for _ in range(3))
        least = np.ones(len(plan.roots), dtype=np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                n = batch.column("n").to_numpy()
                m = 100 - 25 + (25 * n * documents) // max(total, 1)
                sizes = batch.column("terms").value_lengths().to_numpy()
                rows = np.repeat(np.arange(len(n)), sizes)
                terms, tf = batch.column("terms").flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
                sums = np.zeros((plan.size, len(n)), dtype=np.int64)
                sums[terms, rows] = weights[terms] * ((1_000_000_000 * tf) // (1000 * tf + 12 * m[rows]))
                for nodes, a, b in plan.levels:
                    sums[nodes] = sums[a] + sums[b]
                found = sums[plan.roots]
                q, d = np.nonzero(found >= least[:, None])
                if not len(q):
                    continue
                ids = batch.column("doc_id").fill_null(missing).to_numpy()
                query, score, doc = np.concatenate([query, q]), np.concatenate([score, found[q, d]]), np.concatenate([doc, ids[d]])
                keep = _best(query, score, doc, top)
                query, score, doc = query[keep], score[keep], doc[keep]
                full = np.flatnonzero(np.bincount(query, minlength=len(least)) == top)
                least[full] = score[np.searchsorted(query, full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(score), pa.array(doc, mask=doc == missing)], names=["query", "score", "doc_id"])
    return run


def _passes(items: DataFrame, pass_terms: int):
    """The items with their terms, in groups of at most about ``pass_terms`` terms; items without terms are left out."""
    group, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        chunk = next(text_chunks([pa.RecordBatch.from_arrays([pa.array([row["text"]], pa.string())], names=["text"])]))
        terms, _ = chunk_terms(chunk)
        if not len(terms):
            continue
        if group and size + len(terms) > pass_terms:
            yield group
            group, size = [], 0
        group.append((row["item_id"], terms))
        size += len(terms)
    if group:
        yield group


def search(docs: DataFrame, items: DataFrame, top: int = TOP, pass_terms: int = PASS_TERMS, path: str | None = None) -> DataFrame:
    """The best documents for each item by a whole-number form of the BM25 score.

    Needs ``doc_id`` and ``text`` of the documents and ``item_id`` and ``text`` of
    the items; other columns are ignored. Returns ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score`` for the ``top`` documents with a score above 0; of
    equal scores the lowest doc_id comes first, a missing one last.

    The items are the question, so each pass over the documents takes as many as
    have ``pass_terms`` terms together, and they pass through the driver in these
    groups. Items without terms, null texts too, have no result. Items that repeat
    an id are ranked each for itself; documents that repeat one are ranked row by row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = path or run_path(spark, "search")
    item_type = items.schema["item_id"].dataType.simpleString()
    ranked = None
    for turn, group in enumerate(_passes(items, pass_terms)):
        plan = share_sums([terms for _, terms in group])
        (docs.select("doc_id", "text").mapInArrow(_counts(plan.terms), "doc_id long, n long, terms array<int>, times array<int>")
         .write.parquet(f"{path}/{turn}/counts"))
        counts = spark.read.parquet(f"{path}/{turn}/counts")
        documents, total = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        df = np.zeros(len(plan.terms))
        for row in counts.select("terms").mapInArrow(_frequencies(len(df)), "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
            df[row["term"]] = row["df"]  # as many as the group has terms
        weights = np.floor(1000 * np.log((2.0 * documents + 2) / (2 * df + 1))).astype(np.int64)
        found = counts.mapInArrow(_search(plan, weights, documents, total, top), "query long, score long, doc_id long")

        # Every task hands on its best; merging them in parts first keeps the last step small for any number of tasks.
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        best = lambda rows, *keys: (rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
                                    .where(F.col("rank") <= top))
        found = best(found.withColumn("part", F.spark_partition_id() % 64), "query", "part")
        found = best(found, "query")
        names = spark.createDataFrame([(k, item) for k, (item, _) in enumerate(group)], f"query long, item_id {item_type}")
        found = found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        ranked = found if ranked is None else ranked.unionByName(found)
    if ranked is None:
        return spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    return ranked


def search_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """The documents closest to each benchmark item."""
    return search(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
