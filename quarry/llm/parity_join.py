"""Documents whose word shingles overlap almost completely, joined exactly.

The join finds every pair of documents whose shingle sets have a Jaccard
similarity of at least ``percent / 100``, without comparing all pairs:

* A set is cut into parts by a hash of its shingles, and the hashes in each
  part are XORed into one 64-bit symbol. A shingle held by only one of two
  sets changes one symbol, so the number of differing symbols (the Hamming
  distance of the sketches) never exceeds the symmetric difference.
* Two linked sets of which the smaller has ``n`` shingles differ in at most
  ``n * (100 - percent) / percent`` shingles. With more parts than that, at
  least one symbol is equal (pigeonhole), so an equi-join on symbols finds
  the pair. Sets are sketched per size band; a set that may have partners in
  the band below is sketched there too.
* Empty parts are equal in unrelated sets. Each sketch has some parts to
  spare, so that a set with few empty parts need not join on them; the few
  sets with more are sketched again with other hashes among themselves.

Documents with equal sets are one node. Only connectivity is asked for, so
the nodes that share a symbol are first compared with the most typical one of
them (the one with most shared symbols), and a group of ``n`` near copies
costs about ``n`` comparisons instead of ``n * n``. Nodes that share a symbol
and are still in different components are then compared in full where at most
``CROWD`` nodes have the symbol, and with ``CENTRES`` more members where it is
a crowd.

What is then still apart in a crowd mostly holds one common passage and is not
alike. These sets are joined on their rarest shingles (prefix filter). Of two
linked sets, at most a fifth or so of the larger and about half that share of
the smaller is missing in the other, so in any common order of the shingles both
begin with the same shared one after that many others at most. With the rarest
shingles first, those of the common passage come last and join nothing, while
every linked pair is still found. How common a shingle is comes from counts in
``BINS`` bins of a hash: a table of fixed size, which sets the order only and so
never the result.

Texts are large, so a pair's texts meet only where its bit sketches allow a link.
A sketch holds parities of the shingles, with two to four bits for each of them.
Two sketches differ in no more bits than the sets differ in shingles, and those of
sets that share only a passage differ in too many, however long the texts are.

Results for odd rows: a null or blank text has an empty set and is linked
with nothing. A row without a document id takes no part and has no
component. Rows that repeat a document id are kept, each with its own set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.arrow import Tally, list_column, lists, signed
from quarry.llm.selection import sized
from quarry.llm.words import find_words, mix, shingle_sets, text_chunks
from quarry.operators.graph import connected_components
from quarry.session import checkpoint_root, scratch_dir, stored

SHINGLE_WORDS = 5
PERCENT = 80
BAND_GROWTH = 1.25
SKETCHES = 3
KEY_BITS = 48
CROWD = 32
CENTRES = 3
# Texts that one task compares with the same other one.
PARTNERS = 2_000
BINS = 1 << 20
BIN_PARTS = 64
# Least number of sketch bits for each shingle.
PARITY_BITS = 2


def most_different(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """The largest symmetric difference of linked sets of which the smaller has ``size`` items."""
    return size * (100 - percent) // percent


def _bands(largest: int, percent: int) -> np.ndarray:
    """The smallest size of every band; partners of a set lie in its own band or a next one."""
    growth = max(BAND_GROWTH, 1.06 * 100 / percent)
    floors = [1]
    while floors[-1] <= largest:
        floors.append(int(floors[-1] * growth) + 1)
    return np.array(floors)


def _parity(items: np.ndarray, owners: np.ndarray, width: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """XOR symbols of all parts of every set, and the set of each; set ``i`` has ``width[i]`` parts."""
    base = np.concatenate([[0], np.cumsum(width)])
    place = mix(items + np.uint64(seed))
    slot = base[owners] + (place % width[owners].astype(np.uint64)).astype(np.int64)
    order = np.argsort(slot, kind="stable")
    sorted_slots = slot[order]
    first = np.flatnonzero(np.r_[True, sorted_slots[1:] != sorted_slots[:-1]]) if len(order) else order
    symbols = np.zeros(base[-1], np.uint64)
    if len(first):
        symbols[sorted_slots[first]] = np.bitwise_xor.reduceat(mix(place[order]), first)
    return symbols, np.repeat(np.arange(len(width)), width)


def _labelled(symbols: np.ndarray, owner: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Join keys: equal for equal symbols of the same part of the same sketch.

    They are most of what the join moves, so they have ``KEY_BITS`` only. Keys equal by chance cost a comparison.
    """
    part = np.arange(len(owner)) - np.searchsorted(owner, owner)
    return mix(symbols + mix(sketch.astype(np.uint64) << np.uint64(32) | part.astype(np.uint64))) >> np.uint64(64 - KEY_BITS)


def _symbols(
    hashes: np.ndarray, owners: np.ndarray, sizes: np.ndarray, bands: np.ndarray, floors: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Join keys ``(key, owner)`` of sets sketched in the given band each.

    ``owners`` is the set of every hash, ascending; ``sizes`` and ``bands``
    are per set.
    """
    differing = most_different(floors[bands + 1] - 1, percent)
    spare = np.minimum(differing // 4, 2 + differing // 16)
    parts = np.where(differing > 0, differing + 1 + spare, 0)
    keys, key_owners = [], []
    open_sets = np.flatnonzero((parts > 0) & (sizes > 0))
    for sketch in range(SKETCHES):
        if not len(open_sets):
            break
        number = np.full(len(sizes), -1)
        number[open_sets] = np.arange(len(open_sets))
        mine = number[owners] >= 0
        of, items = number[owners[mine]], hashes[mine]
        width = parts[open_sets]
        symbols, owner = _parity(items, of, width, 2 * sketch + 1)
        empty = np.bincount(owner[symbols == 0], minlength=len(open_sets))
        crowded = empty > spare[open_sets]
        used = symbols != 0
        if sketch == SKETCHES - 1:
            used |= crowded[owner]
        keys.append(_labelled(symbols, owner, bands[open_sets][owner] * SKETCHES + sketch)[used])
        key_owners.append(open_sets[owner[used]])
        open_sets = open_sets[crowded]
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(key_owners)


def _set_ids(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit value per set, equal for equal sets; 0 for an empty one."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
    sizes = np.diff(offsets)
    return np.where(sizes > 0, mix(total[offsets[1:]] - total[offsets[:-1]] + sizes.astype(np.uint64)), np.uint64(0))


def _emit_sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_chunks(batches):
            hashes, offsets = shingle_sets(find_words(data, bounds, fold_case=True), length)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(signed(_set_ids(hashes, offsets)))],
                ["doc_id", "n_shingles", "node"],
            )

    return run


def _sketched(
    sizes: np.ndarray, percent: int
) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """The size bands, and twice ``(band, chosen)`` of every set: its own band and, where partners may be, the one below."""
    floors = _bands(int(sizes.max(initial=1)) + 1, percent)
    own = np.searchsorted(floors, np.maximum(sizes, 1), "right") - 1
    smallest_partner = -(-sizes * percent // 100)
    below = (own > 0) & (smallest_partner < floors[own])
    return floors, iter([(own, sizes > 0), (np.maximum(own - 1, 0), below)])


def _emit_keys(length: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, bounds in text_chunks(batches):
            hashes, offsets = shingle_sets(find_words(data, bounds, fold_case=True), length)
            sizes = np.diff(offsets)
            owners = np.repeat(np.arange(len(sizes)), sizes)
            nodes = signed(_set_ids(hashes, offsets))
            floors, sketched = _sketched(sizes, percent)
            for bands, chosen in sketched:
                mine = chosen[owners]
                keys, of = _symbols(hashes[mine], owners[mine], np.where(chosen, sizes, 0), bands, floors, percent)
                yield pa.RecordBatch.from_arrays([pa.array(signed(keys)), pa.array(nodes[of])], ["key", "node"])

    return run


def _own_sets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with a text and a node whose text is the node's, and their sets; a repeated document id brings others."""
    for rows, data, bounds in text_chunks(batches):
        hashes, offsets = shingle_sets(find_words(data, bounds, fold_case=True), length)
        own = signed(_set_ids(hashes, offsets)) == rows.column("node").to_numpy()
        sizes = np.diff(offsets)
        yield rows.filter(pa.array(own)), hashes[np.repeat(own, sizes)], np.concatenate([[0], np.cumsum(sizes[own])])


def _packed(tally: Tally) -> Iterator[pa.RecordBatch]:
    """Counted bins as rows that each hold one part of all bins."""
    for bins, counts in tally.take():
        parts, sizes = np.unique(bins // np.uint64(BINS // BIN_PARTS), return_counts=True)
        lists_of = [list_column(values, sizes, pa.int64()) for values in (signed(bins), counts)]
        yield pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), *lists_of], ["part", "bins", "counts"])


def _emit_bins(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for _, hashes, _ in _own_sets(batches, length):
            tally.add(hashes % np.uint64(BINS))
        yield from _packed(tally)

    return run


def _add_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tally = Tally()
    for rows in batches:
        bins, counts = (rows.column(name).flatten().to_numpy() for name in ("bins", "counts"))
        tally.add(bins.astype(np.uint64), counts)
    yield from _packed(tally)


def _how_common(texts: DataFrame, length: int) -> np.ndarray:
    """For every bin, the number of texts' shingles in it."""
    kinds = "part int, bins array<bigint>, counts array<bigint>"
    added = texts.mapInArrow(_emit_bins(length), kinds).repartition("part").mapInArrow(_add_bins, kinds)
    common = np.zeros(BINS, np.int64)
    for rows in added.toArrow().to_batches():
        np.add.at(common, rows.column("bins").flatten().to_numpy(), rows.column("counts").flatten().to_numpy())
    return common


def _prefixes(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How many first shingles hold a common one, for the smaller and the larger of two linked sets."""
    shared_by_smaller = -(-2 * percent * sizes // (100 + percent))
    shared_by_larger = -(-percent * sizes // 100)
    return sizes - shared_by_smaller + 1, sizes - shared_by_larger + 1


def _emit_rarest(length: int, percent: int, common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, hashes, offsets in _own_sets(batches, length):
            sizes = np.diff(offsets)
            owners = np.repeat(np.arange(len(sizes)), sizes)
            seen = common[(hashes % np.uint64(BINS)).astype(np.int64)]
            order = np.lexsort((hashes, seen, owners))
            place = np.arange(len(hashes)) - offsets[owners]
            smaller, larger = _prefixes(sizes, percent)
            # A shingle alone in its bin is in no other set.
            used = (place < larger[owners]) & (seen[order] > 1)
            of = owners[used]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(signed(hashes[order][used])),
                    rows.column("node").take(pa.array(of)),
                    pa.array(sizes[of]),
                    pa.array(sizes[of] - place[used]),
                    pa.array(place[used] < smaller[of]),
                ],
                ["key", "node", "size", "rest", "smaller"],
            )

    return run


def _emit_parities(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, hashes, offsets in _own_sets(batches, length):
            sizes = np.diff(offsets)
            # Powers of two, so that a longer sketch can be folded to the length of a shorter one.
            widths = 1 << np.ceil(np.log2(np.maximum(sizes * PARITY_BITS / 64, 1))).astype(np.int64)
            width = np.repeat(widths, sizes)
            bit = mix(hashes)
            word = ((bit >> np.uint64(6)) % width.astype(np.uint64)).astype(np.int64)
            sketch = np.zeros(widths.sum(), np.uint64)
            np.bitwise_xor.at(sketch, np.repeat(np.cumsum(widths) - widths, sizes) + word, np.uint64(1) << (bit & np.uint64(63)))
            words = list_column(signed(sketch), widths, pa.int64())
            yield pa.RecordBatch.from_arrays([rows.column("node"), pa.array(sizes), words], ["node", "size", "parity"])

    return run


def _differing_bits(first: pa.Array, second: pa.Array) -> np.ndarray:
    """In how many bits the sketches of each row differ, the longer one folded to the length of the other."""
    sides = [lists(first), lists(second)]
    widths = np.minimum(sides[0][1], sides[1][1])
    starts = np.cumsum(widths) - widths
    differing = np.zeros(widths.sum(), np.int64)
    for words, sizes in sides:
        place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        np.bitwise_xor.at(differing, np.repeat(starts, sizes) + place % np.repeat(widths, sizes), words)
    return np.add.reduceat(np.bitwise_count(differing.view(np.uint64)), starts, dtype=np.int64)


def _emit_close(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if rows.num_rows:
                most = most_different(rows.column("smaller").to_numpy(), percent)
                close = _differing_bits(rows.column("parity_a"), rows.column("parity_b")) <= most
                yield rows.select(["a", "b"]).filter(pa.array(close))

    return run


def _texts_of(wanted: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """``wanted`` (``node`` and more) with the text of the document that stands for each node."""
    return texts.join(sized(wanted.join(nodes, "node")), "doc_id").drop("doc_id")


def _dealt(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``node, centre, part`` of all ``a``, whose centre is their ``b``, and of the centres.

    A centre with many partners has several parts and is in each of them.
    """
    parts = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / PARTNERS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("a"), F.col("parts")).cast("int").alias("part")
    members = pairs.join(parts, "b").select(F.col("a").alias("node"), F.col("b").alias("centre"), part)
    all_parts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    return members, parts.select(F.col("b").alias("node"), F.col("b").alias("centre"), all_parts)


def _close(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs whose bit sketches do not rule out a link."""
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sketched = _texts_of(ends, nodes, texts).mapInArrow(_emit_parities(length), "node bigint, size bigint, parity array<bigint>")
    # Sketches grow with the texts, so their size and not their number says how to join them.
    sketches = stored(sketched.dropDuplicates(["node"]), scratch_dir(pairs.sparkSession, "sketches"))
    members, centres = _dealt(pairs)
    first, second = (
        side.join(sketches, "node").select("centre", "part", *[F.col(name).alias(f"{name}_{end}") for name in ("node", "size", "parity")])
        for side, end in ((members, "a"), (centres, "b"))
    )
    pairs = first.join(second, ["centre", "part"]).withColumnsRenamed({"node_a": "a", "node_b": "b"})
    smaller, larger = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    pairs = pairs.where(100 * smaller >= percent * larger).select("a", "b", "parity_a", "parity_b", smaller.alias("smaller"))
    return pairs.mapInArrow(_emit_close(percent), "a bigint, b bigint").checkpoint()


def _compare(length: int, percent: int):
    """Compares sorted rows with the first of their ``centre`` and ``part``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held = None, np.zeros(0, np.uint64)
        for rows, hashes, offsets in _own_sets(batches, length):
            node, centre, part = (rows.column(name).to_numpy() for name in ("node", "centre", "part"))
            starts = np.flatnonzero(np.r_[True, (centre[1:] != centre[:-1]) | (part[1:] != part[:-1])]) if len(node) else node
            linked = np.zeros(len(node), bool)
            for start, stop in zip(starts, np.append(starts[1:], len(node))):
                if known != (centre[start], part[start]):
                    known, held = (centre[start], part[start]), hashes[offsets[start] : offsets[start + 1]]
                mine = hashes[offsets[start] : offsets[stop]]
                place = np.minimum(np.searchsorted(held, mine), len(held) - 1)
                shared = np.concatenate([[0], np.cumsum(held[place] == mine)])[offsets[start : stop + 1] - offsets[start]]
                common, sizes = np.diff(shared), np.diff(offsets[start : stop + 1])
                linked[start:stop] = 100 * common >= percent * (sizes + len(held) - common)
            linked &= node != centre
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(centre[linked])], ["a", "b"])

    return run


def _links(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs of nodes ``a, b`` whose sets are similar enough.

    The texts of all ``a`` go to their ``b``, whose text comes first.
    """
    members, centres = _dealt(pairs)
    placed = _texts_of(members.union(centres), nodes, texts).repartition("centre", "part")
    ordered = placed.sortWithinPartitions("centre", "part", F.desc(F.col("node") == F.col("centre")))
    return ordered.mapInArrow(_compare(length, percent), "a bigint, b bigint")


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct pairs of different nodes, the larger first."""
    return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _placed(members: DataFrame, found: DataFrame) -> DataFrame:
    """``members`` with the component of each node; a node without links is its own."""
    return members.join(found, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))


def _joined(found: DataFrame, links: DataFrame) -> DataFrame:
    """Components after more links."""
    known = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(known.union(links), "a", "b").checkpoint()


def _across(placed: DataFrame) -> DataFrame:
    """Pairs of nodes that share a key and are in different components."""
    others = placed.select("key", F.col("node").alias("b"), F.col("component").alias("theirs"))
    return placed.join(others, "key").where("node < b and component != theirs").select(F.col("node").alias("a"), "b")


def _apart_in_crowds(crowds: DataFrame, found: DataFrame, nodes: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """All pairs that may be linked among crowd members in different components."""
    placed = _placed(crowds, found)
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = sized(placed.join(mixed, "key").select("node", "component").distinct())
    held = _texts_of(apart.select("node"), nodes, texts)
    kinds = "key bigint, node bigint, size bigint, rest bigint, smaller boolean"
    rarest = held.mapInArrow(_emit_rarest(length, percent, _how_common(held, length)), kinds)
    keys = rarest.dropDuplicates(["key", "node"]).join(apart, "node").checkpoint()
    named = [F.col(name).alias(f"{name}_b") for name in ("node", "size", "rest", "component")]
    pairs = keys.where("smaller").join(keys.select("key", *named), "key")
    pairs = pairs.where("component != component_b and (size < size_b or size = size_b and node < node_b)")
    # From their first common shingle on, both sets must still hold all that linked sets share.
    enough = (100 + percent) * F.least("rest", "rest_b") >= percent * (F.col("size") + F.col("size_b"))
    return pairs.where(enough).select(F.col("node").alias("a"), F.col("node_b").alias("b"))


def similar_groups(docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``n_shingles`` is the size of the set of ``length``-word shingles, with A
    to Z lower-cased; a shorter text is one shingle. ``component_id`` is the
    smallest document id reachable over links, the document's own included.
    """
    checkpoint_root(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    sets = texts.mapInArrow(_emit_sets(length), f"doc_id {kind}, n_shingles bigint, node bigint").checkpoint()
    nodes = sets.where("n_shingles > 0 and doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))

    keys = texts.where("doc_id is not null").mapInArrow(_emit_keys(length, percent), "key bigint, node bigint")
    # One exchange: rows are two numbers, and a window needs no second copy of them.
    same = Window.partitionBy("key")
    shared = keys.select("key", "node", F.min("node").over(same).alias("low"), F.max("node").over(same).alias("high"))
    members = shared.where("low < high").select("key", "node").distinct().checkpoint()
    weight = F.count(F.lit(1)).over(Window.partitionBy("node")).alias("weight")
    best = F.max(F.struct("weight", F.col("node").alias("b"))).alias("best")
    centres = members.select("key", "node", weight).groupBy("key").agg(best).select("key", "best.*")
    # Symbols of a large group have many centres; each node is first compared with its best one.
    nearest = members.join(centres, "key").where("node != b").groupBy("node").agg(F.max(F.struct("weight", "b")).alias("best"))
    stars = _ordered(nearest.select(F.col("node").alias("a"), F.col("best.b").alias("b"))).checkpoint()

    nodes = nodes.checkpoint()
    links = _links(_close(stars, nodes, texts, length, percent), nodes, texts, length, percent).checkpoint()
    found = connected_components(links, "a", "b").checkpoint()

    placed = _placed(members, found)
    picks = [F.max_by("node", F.xxhash64("node", F.lit(k))).alias(f"pick{k}") for k in range(CENTRES)]
    mixed = (
        placed.groupBy("key")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"), *picks)
        .where("low < high")
    )
    apart = placed.join(mixed, "key").checkpoint()
    few = apart.where(F.col("n") <= CROWD).select("key", "node", "component")
    # Symbols of one crowd mostly pick the same members; each member is compared with CENTRES in all.
    crowds = apart.where(F.col("n") > CROWD)
    picked = [F.max_by(f"pick{k}", F.xxhash64(f"pick{k}", F.lit(k))).alias(f"pick{k}") for k in range(CENTRES)]
    crowd = crowds.groupBy("node").agg(*picked)
    crowd = crowd.select(F.col("node").alias("a"), F.explode(F.array(*[f"pick{k}" for k in range(CENTRES)])).alias("b"))
    rest = _ordered(_across(few).union(crowd)).join(stars, ["a", "b"], "left_anti").checkpoint()
    more = _links(_close(rest, nodes, texts, length, percent), nodes, texts, length, percent).checkpoint()
    if not more.isEmpty():
        found = _joined(found, more)
    if not crowds.isEmpty():
        left = _ordered(_apart_in_crowds(crowds.select("key", "node"), found, nodes, texts, length, percent)).checkpoint()
        last = _links(_close(left, nodes, texts, length, percent), nodes, texts, length, percent).checkpoint()
        if not last.isEmpty():
            found = _joined(found, last)

    placed_nodes = nodes.join(found, "node", "left").select(
        "node", "doc_id", F.coalesce("component", "node").alias("component")
    )
    smallest = placed_nodes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_node = placed_nodes.join(smallest, "component").select("node", "component_id")
    return sets.join(of_node, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
    )
