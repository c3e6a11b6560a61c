"""The best documents for each of a set of queries, by exact term weights.

A term's part in a document's score grows with its frequency there, levels off, and
counts less in long documents (BM25, in whole numbers so that every run and every
cluster ranks alike). Skipping never changes a result:

* Every text is read once and stored as a vector: the frequencies of the terms that
  some query asks for, and the text's length.
* A task takes its vectors in pieces. It groups the documents of a piece by
  similarity (each joins the nearest of some of them), so that each term's posting
  list falls into blocks of similar documents. A block's summary is the largest
  value of each coordinate over its documents, which bounds what any of them can
  score for a query.
* A query only opens the lists without which no document can reach the worst of
  its ``k`` results so far, and in them only blocks whose bound reaches it. The
  documents there are scored in full.

Each task returns its ``k`` best documents per query, and Spark ranks these. Queries
are taken in blocks of ``QUERIES``, which bounds what the driver and a task hold.

Results for odd rows: a text without terms (null, empty or marks only) is never found
and does not count as a document; a query without terms finds nothing. Rows of
queries that share an item id are one query with the terms of all. Rows of documents
are never merged: repeated ones take a rank each, and one without an id comes after
equally good ones. Equal scores go by ascending document id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.arrow import list_column, lists
from quarry.llm.words import Words, find_words, text_chunks
from quarry.session import scratch_dir

BEST = 50
QUERIES = 1_000
# Cells of the matrix of one piece (documents by terms), and documents per group of similar ones.
PIECE_CELLS = 6_000_000
GROUP = 32

_BYTES = np.arange(256)
_IN_TERM = (_BYTES >= 0x80) | np.isin(_BYTES, list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
_AS_WORDS = np.where(_IN_TERM, _BYTES, 0x20).astype(np.uint8)


def find_terms(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Terms: runs of ASCII letters and digits and of all characters beyond ASCII, A to Z lower-cased."""
    return find_words(_AS_WORDS[data], bounds, fold_case=True)


@dataclass
class Queries:
    """Queries as sets of terms: query ``q`` has ``terms[q]``, places in ``vocabulary`` (ascending hashes)."""

    items: pa.Array
    vocabulary: np.ndarray
    terms: list[np.ndarray]

    def chosen(self) -> np.ndarray:
        """A column of ones and zeros over the vocabulary for every query."""
        ones = np.zeros((len(self.vocabulary), len(self.terms)))
        for query, places in enumerate(self.terms):
            ones[places, query] = 1
        return ones


def read_queries(table: pa.Table) -> Queries:
    """Queries of a table with ``item_id`` and a list of ``texts``."""
    found = []
    for texts in table["texts"].to_pylist():
        data = np.frombuffer(" ".join(texts).encode(), np.uint8)
        found.append(np.unique(find_terms(data, np.array([0, len(data)])).hashes))
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
    return Queries(table["item_id"].combine_chunks(), vocabulary, [np.searchsorted(vocabulary, terms) for terms in found])


def _vectors(vocabulary: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_chunks(batches):
            words = find_terms(data, bounds)
            place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
            asked = vocabulary[place] == words.hashes
            keys, counts = np.unique(words.documents()[asked] * len(vocabulary) + place[asked], return_counts=True)
            sizes = np.bincount(keys // len(vocabulary), minlength=rows.num_rows)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(np.diff(words.offsets)),
                    list_column((keys % len(vocabulary)).astype(np.int32), sizes, pa.int32()),
                    list_column(counts, sizes, pa.int64()),
                ],
                ["doc_id", "length", "terms", "counts"],
            )

    return run


def _holders(size: int):
    """The number of documents that hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for rows in batches:
            total += np.bincount(rows.column("terms").flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], ["term", "n"])

    return run


@dataclass
class Weights:
    """What a term's occurrences add to a score, from counts over all documents."""

    documents: int
    length: int
    terms: np.ndarray

    def matrix(self, rows: pa.RecordBatch) -> np.ndarray:
        """What every term adds for every row of vectors. All values are whole and below 2**53."""
        terms, sizes = lists(rows.column("terms"))
        counts, _ = lists(rows.column("counts"))
        relative = 50 + 50 * rows.column("length").to_numpy() * self.documents // self.length
        owner = np.repeat(np.arange(rows.num_rows), sizes)
        found = np.zeros((rows.num_rows, len(self.terms)))
        found[owner, terms] = self.terms[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * relative[owner]))
        return found


def _similar(matrix: np.ndarray) -> np.ndarray:
    """For each row, the number of the nearest of some rows, by the angle between them."""
    sizes = np.sqrt((matrix**2).sum(axis=1))
    directions = (matrix / np.maximum(sizes, 1)[:, None]).astype(np.float32)
    return (directions @ directions[:: GROUP].T).argmax(axis=1)


def _candidates(matrix: np.ndarray, queries: Queries, chosen: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Which documents (rows) may score ``least`` or more for each query (columns); nearly all where that is 0."""
    open_queries = least <= 0
    found = np.zeros((len(matrix), len(queries.terms)), bool)
    found[:, open_queries] = True
    highest = matrix.max(axis=0)
    asking: dict[int, list[int]] = {}
    for query in np.flatnonzero(~open_queries):
        terms = queries.terms[query]
        terms = terms[np.argsort(-highest[terms], kind="stable")]
        # A document without the terms before this one scores at most what is left.
        left = np.cumsum(highest[terms][::-1])[::-1]
        for term in terms[(left >= least[query]) & (highest[terms] > 0)]:
            asking.setdefault(int(term), []).append(int(query))
    if not asking:
        return found
    group = _similar(matrix)
    order = np.argsort(group, kind="stable")
    for term, asked in asking.items():
        postings = order[matrix[order, term] > 0]
        starts = np.flatnonzero(np.r_[True, np.diff(group[postings]) != 0])
        shared = np.unique(np.concatenate([queries.terms[query] for query in asked]))
        summaries = np.maximum.reduceat(matrix[np.ix_(postings, shared)], starts)
        reaches = summaries @ chosen[np.ix_(shared, asked)] >= least[asked]
        found[np.ix_(postings, asked)] |= np.repeat(reaches, np.diff(np.append(starts, len(postings))), axis=0)
    return found


def _best(results: pa.Table, k: int) -> pa.Table:
    """The first ``k`` results of each query."""
    results = results.sort_by([("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
    query = results["query"].to_numpy()
    return results.filter(pa.array(np.arange(len(query)) - np.searchsorted(query, query) < k))


def _pieces(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _search(queries: Queries, weights: Weights, k: int, cells: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = queries.chosen()
        least = np.zeros(len(queries.terms))
        results = None
        for rows in _pieces(batches, max(1, cells // len(queries.vocabulary))):
            matrix = weights.matrix(rows)
            wanted = _candidates(matrix, queries, chosen, least)
            new = []
            for query in np.flatnonzero(wanted.any(axis=0)):
                documents = np.flatnonzero(wanted[:, query])
                scores = matrix[np.ix_(documents, queries.terms[query])].sum(axis=1)
                documents, scores = (x[(scores > 0) & (scores >= least[query])] for x in (documents, scores))
                new.append((np.full(len(documents), query), scores.astype(np.int64), documents))
            if not new:
                continue
            query, score, document = (np.concatenate(x) for x in zip(*new))
            ids = rows.column("doc_id").take(pa.array(document))
            added = pa.table({"query": query, "score": score, "doc_id": ids})
            results = _best(added if results is None else pa.concat_tables([results, added]), k)
            full, counts = np.unique(results["query"].to_numpy(), return_counts=True)
            last = np.cumsum(counts) - 1
            least[full[counts == k]] = results["score"].to_numpy()[last[counts == k]]
        if results is not None:
            items = queries.items.take(results["query"].combine_chunks())
            named = pa.table({"item_id": items, "doc_id": results["doc_id"], "score": results["score"]})
            yield from named.combine_chunks().to_batches()

    return run


def search(docs: DataFrame, asked: DataFrame, k: int = BEST, queries: int = QUERIES, cells: int = PIECE_CELLS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best rows of ``docs`` (``doc_id, text``) for every item of ``asked`` (``item_id, text``)."""
    items = asked.groupBy("item_id").agg(F.collect_list("text").alias("texts"))
    blocks = max(1, -(-items.count() // queries))
    ids = {name: frame.schema[name].dataType.simpleString() for name, frame in (("item_id", asked), ("doc_id", docs))}
    kinds = f"item_id {ids['item_id']}, doc_id {ids['doc_id']}, score bigint"
    found = docs.sparkSession.createDataFrame([], kinds)
    for number in range(blocks):
        block = read_queries(items.where(F.pmod(F.hash("item_id"), F.lit(blocks)) == number).toArrow())
        if len(block.vocabulary):
            found = found.union(_search_block(docs, block, k, cells, ids["doc_id"], kinds))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, queries: Queries, k: int, cells: int, id_kind: str, kinds: str) -> DataFrame:
    """The best documents of every task for one block of queries."""
    stored = scratch_dir(docs.sparkSession, "term-vectors")
    size = len(queries.vocabulary)
    columns = f"doc_id {id_kind}, length bigint, terms array<int>, counts array<bigint>"
    docs.select("doc_id", "text").mapInArrow(_vectors(queries.vocabulary), columns).where("length > 0").write.parquet(stored)
    vectors = docs.sparkSession.read.parquet(stored)
    total = vectors.agg(F.count(F.lit(1)).alias("documents"), F.sum("length").alias("length")).first()
    held = vectors.mapInArrow(_holders(size), "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    holders = np.zeros(size, np.int64)
    holders[held["term"].to_numpy()] = held["n"].to_numpy()
    weights = [math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * int(n) + 1))) for n in holders]
    found = Weights(total["documents"], total["length"] or 1, np.array(weights, np.int64))
    return vectors.mapInArrow(_search(queries, found, k, cells), kinds)
