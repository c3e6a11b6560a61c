"""How two tokenizers cut the same texts: aligned groups of tokens and linked ids.

A byte-level vocabulary (side A) and a piece vocabulary with byte fallback (side
B) encode every text, with one space put before it. Tokens of both sides then
have places on the same bytes:

* Tokens are *linked* where their byte ranges overlap. Of two overlapping tokens,
  the one that starts later starts inside the other. So an as-of join by document
  finds, for the start of each token, the token of the other side that covers it,
  and both directions together give all links.
* Where tokens of both sides end at the same byte, a *group* ends. Groups are the
  smallest pieces of text that both sides can exchange.

How often a pair of ids is linked in the whole corpus tells which id of A stands
for an id of B. :func:`count_links` makes that table, :func:`weigh_links` looks
every link up in it. The lookup goes through the table in blocks of ``BLOCK``
pairs, so no task ever holds more, however many pairs there are.

Results for odd rows: a null or empty text has no tokens, and neither has one
that a side cannot reproduce byte for byte (its characters are normalised, for
example). Rows are never merged: repeated rows and repeated or missing document
ids each keep their own result. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow import Tally, list_column, lists, slices
from quarry.llm.words import text_chunks

# How byte-level vocabularies of this family cut a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK = 4_000_000
_B_BITS = 32


@dataclass
class Vocabulary:
    """A tokenizer as a function from texts to ids, with the bytes of every id."""

    encode: Callable[[list[str]], list[list[int]]]
    token_bytes: pa.Array


@lru_cache(maxsize=2)
def _byte_level(ranks: bytes) -> Vocabulary:
    """From lines of base64 token and rank."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
    tokens: list[bytes | None] = [None] * (max(merges.values()) + 1)
    for token, rank in merges.items():
        tokens[rank] = token
    return Vocabulary(
        lambda texts: [encoding.encode_ordinary(f" {text}") for text in texts], pa.array(tokens, pa.large_binary())
    )


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Vocabulary:
    """From a model with byte fallback that puts a space before each text itself."""
    import sentencepiece

    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)

    def spelled(piece: int) -> bytes:
        text = encoder.id_to_piece(piece)
        return bytes([int(text[3:-1], 16)]) if encoder.is_byte(piece) else text.replace("▁", " ").encode()

    tokens = pa.array([spelled(piece) for piece in range(encoder.get_piece_size())], pa.large_binary())
    return Vocabulary(lambda texts: encoder.encode(texts, num_threads=1), tokens)


@dataclass
class _Side:
    """The tokens of several texts: ids and, in the joined bytes of all texts, where each ends."""

    ids: np.ndarray
    ends: np.ndarray
    documents: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.int64), self.ends[:-1]])[: len(self.ends)]


def _encoded(vocabulary: Vocabulary, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Ids of all tokens, their number in each text, and each text as its tokens spell it."""
    found = [np.array(ids, np.int32) for ids in vocabulary.encode(texts)]
    counts = np.array([len(ids) for ids in found], np.int64)
    ids = np.concatenate(found) if found else np.zeros(0, np.int32)
    _, offsets, data = vocabulary.token_bytes.take(pa.array(ids)).buffers()
    bounds = np.frombuffer(offsets, np.int64)[np.concatenate([[0], np.cumsum(counts)])]
    whole = memoryview(data or b"").cast("B")
    return ids, counts, [whole[start:stop] for start, stop in zip(bounds[:-1], bounds[1:])]


def _both_sides(texts: list[str | None], a: Vocabulary, b: Vocabulary) -> tuple[_Side, _Side]:
    """Tokens of the texts that both vocabularies reproduce exactly."""
    given = [text or "" for text in texts]
    sides = [_encoded(vocabulary, given) for vocabulary in (a, b)]
    wanted = [f" {text}".encode() for text in given]
    whole = np.array(
        [bool(text) and want == one == two for text, want, one, two in zip(given, wanted, sides[0][2], sides[1][2])], bool
    )
    found = []
    for vocabulary, (ids, counts, _) in zip((a, b), sides):
        documents = np.repeat(np.arange(len(given)), counts)
        kept = whole[documents]
        ids = ids[kept]
        sizes = pc.binary_length(vocabulary.token_bytes).to_numpy(zero_copy_only=False)[ids].astype(np.int64)
        found.append(_Side(ids, np.cumsum(sizes), documents[kept]))
    return found[0], found[1]


def _links(a: _Side, b: _Side) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of tokens that overlap, in the order of A and then of B."""
    of_a = pd.DataFrame({"start": a.starts, "document": a.documents, "a": np.arange(len(a.ids))})
    of_b = pd.DataFrame({"start": b.starts, "document": b.documents, "b": np.arange(len(b.ids))})
    under_a = pd.merge_asof(of_a, of_b, on="start", by="document")
    under_b = pd.merge_asof(of_b, of_a, on="start", by="document")
    # Tokens that start together are found in both directions.
    later = a.starts[under_b["a"].to_numpy()] < b.starts
    first = np.concatenate([under_a["a"].to_numpy(), under_b["a"].to_numpy()[later]])
    second = np.concatenate([under_a["b"].to_numpy(), under_b["b"].to_numpy()[later]])
    order = np.argsort(first * max(len(b.ids), 1) + second)
    return first[order], second[order]


def _listed(ids: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Comma-joined ids of every run that ends at one of ``stops``."""
    return pc.binary_join(list_column(pa.array(ids).cast(pa.string()), np.diff(stops, prepend=0), pa.string()), ",")


def _align(ranks: bytes, model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = _byte_level(ranks), _pieces(model)
        for rows, _, _ in text_chunks(batches):
            a, b = _both_sides(rows.column("text").to_pylist(), *vocabularies)
            first, second = _links(a, b)
            closing = np.intersect1d(a.ends, b.ends, assume_unique=True)
            stops_a = np.searchsorted(a.ends, closing, "right")
            stops_b = np.searchsorted(b.ends, closing, "right")
            groups = pc.binary_join_element_wise(_listed(a.ids, stops_a), _listed(b.ids, stops_b), "|")

            def per_row(documents: np.ndarray) -> np.ndarray:
                return np.bincount(documents, minlength=rows.num_rows)

            n_groups = per_row(a.documents[stops_a - 1])
            pairs = a.ids[first].astype(np.int64) << _B_BITS | b.ids[second]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(per_row(a.documents)),
                    pa.array(per_row(b.documents)),
                    pa.array(n_groups),
                    pc.binary_join(list_column(groups, n_groups, pa.string()), ";"),
                    list_column(pairs, per_row(a.documents[first]), pa.int64()),
                ],
                ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"],
            )

    return run


def align_tokens(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """The aligned tokens of every row of ``docs`` (``doc_id, text``).

    ``ranks_path`` is a rank file of a byte-level vocabulary, ``model_path`` a
    piece model; the driver reads both. Output: ``doc_id``; ``n_a``, ``n_b`` and
    ``n_groups``; ``groups``, the ids of both sides group by group, written as
    ``a1,a2|b1;a3|b2,b3``; and ``links``, one number per link, which
    :func:`link_ids` takes apart.
    """
    with open(ranks_path, "rb") as ranks, open(model_path, "rb") as model:
        run = _align(ranks.read(), model.read())
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, groups string, links array<bigint>"
    )


def link_ids(link: str) -> list:
    """Columns ``a_id`` and ``b_id`` of a link."""
    return [
        F.shiftright(link, _B_BITS).cast("int").alias("a_id"),
        F.col(link).bitwiseAND(F.lit((1 << _B_BITS) - 1)).cast("int").alias("b_id"),
    ]


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tally = Tally()
    for rows in slices(batches, "links"):
        tally.add(rows.column("links").flatten().to_numpy())
    for links, counts in tally.take():
        yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], ["link", "n"])


def count_links(aligned: DataFrame) -> DataFrame:
    """``link, a_id, b_id, n, best``: how many links of the corpus hold each pair of ids.

    ``best`` marks the pairs with the highest count of their id of B.
    """
    partial = aligned.select("links").mapInArrow(_tally, "link bigint, n bigint")
    counts = partial.groupBy("link").agg(F.sum("n").alias("n")).select("link", *link_ids("link"), "n")
    highest = counts.groupBy("b_id").agg(F.max("n").alias("most"))
    return counts.join(highest, "b_id").select("link", "a_id", "b_id", "n", (F.col("n") == F.col("most")).alias("best"))


def _look_up(links: np.ndarray, counts: np.ndarray, best: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "links"):
            asked, sizes = lists(rows.column("links"))
            row = np.repeat(np.arange(rows.num_rows), sizes)
            place = np.minimum(np.searchsorted(links, asked), len(links) - 1)
            known = links[place] == asked
            place, row = place[known], row[known]
            # Whole numbers: a sum of weights in doubles would round large ones.
            total = np.zeros(rows.num_rows, np.int64)
            np.add.at(total, row, counts[place])
            found = {
                "n_best": np.bincount(row[best[place]], minlength=rows.num_rows) + rows.column("n_best").to_numpy(),
                "count_sum": total + rows.column("count_sum").to_numpy(),
            }
            names = rows.schema.names
            columns = [pa.array(found[name]) if name in found else rows.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def weigh_links(aligned: DataFrame, counts: DataFrame, block: int = BLOCK) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    ``n_best`` is the number of links whose pair is marked as best in ``counts``,
    ``count_sum`` the sum of all links' counts. ``counts`` should be stored, as it
    is read once for every ``block`` of pairs.
    """
    n_links = F.coalesce(F.size("links"), F.lit(0)).cast("long")
    found = aligned.withColumns({"n_links": n_links, "n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    blocks = -(-counts.count() // block)
    for number in range(blocks):
        part = counts.where(F.pmod(F.hash("link"), F.lit(blocks)) == number)
        table = part.select("link", "n", "best").toArrow().combine_chunks().sort_by("link")
        links, n, best = (table[name].to_numpy() for name in ("link", "n", "best"))
        found = found.mapInArrow(_look_up(links, n, best), found.schema) if len(links) else found
    return found.drop("links")
