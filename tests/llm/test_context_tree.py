"""Text scores: word counts by hand, probabilities that sum to one, a gain from longer contexts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm.context_tree import _decisions, _strings, _weigh, _whole_groups, log_probability, score_texts, string_scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def strings_of(texts, depth):
    found = []
    for t in texts:
        data = np.frombuffer((t or "").encode(), np.uint8)
        found += _strings(data, np.array([0, len(data)]), depth)[0].tolist()
    return found


def levels_of(texts, depth):
    strings, counts = np.unique(np.array(strings_of(texts, depth)), return_counts=True)
    return _weigh(*_decisions(strings, counts), None, depth, 0)[0]


def by_definition(texts, depth, string):
    """log10 probability of a string's last byte, with the weighting written as a recursion."""
    strings = strings_of(texts, depth)

    def bits_after(context, prefix):
        """Zeros and ones that followed the leading bits of a byte after the context."""
        ends = [s for s in strings if s >> 8 & ((1 << 8 * len(context)) - 1) == number(context)]
        bits = [format(s & 255, "08b") for s in ends]
        after = [b[len(prefix)] for b in bits if b.startswith(prefix)]
        return after.count("0"), after.count("1")

    def number(context):
        return sum(b << 8 * i for i, b in enumerate(context))

    def kt(zeros, ones):
        return math.exp(math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1)) / math.pi

    def whole(context, prefix):
        zeros, ones = bits_after(context, prefix)
        if not zeros + ones or len(context) == depth:
            return kt(zeros, ones)
        longer = {s >> 8 * (len(context) + 1) & 255 for s in strings}
        return kt(zeros, ones) / 2 + math.prod(whole((*context, b), prefix) for b in longer) / 2

    def one(context, prefix):
        zeros, ones = bits_after(context, prefix)
        if not zeros + ones:
            return None
        here = (ones + 0.5) / (zeros + ones + 1)
        longer = one((*context, string >> 8 * (len(context) + 1) & 255), prefix) if len(context) < depth else None
        stop = kt(zeros, ones) / 2 / whole(context, prefix)
        return here if longer is None else stop * here + (1 - stop) * longer

    total, byte = 0.0, format(string & 255, "08b")
    for k, bit in enumerate(byte):
        p = one((), byte[:k])
        p = 0.5 if p is None else p
        total += math.log10(p if bit == "1" else 1 - p)
    return total


def test_next_byte_probabilities_sum_to_one():
    levels = levels_of(["abracadabra", "abc", "", "été"], 2)
    for context in (0, ord("a") << 8, ord("b") << 8 | ord("a") << 16, 0xEE << 8 | 0x11 << 16):
        assert sum(10 ** log_probability(np.arange(256) + context, levels)) == pytest.approx(1)


def test_depth_zero_is_the_binary_estimate():
    # Three times 'a' (0110 0001) and one end mark (1111 1111).
    p = 1.0
    ones, total = [1, 3, 3, 0, 0, 0, 0, 3], [4, 3, 3, 3, 3, 3, 3, 3]
    for bit, n1, n in zip("01100001", ones, total, strict=True):
        one = (n1 + 0.5) / (n + 1)
        p *= one if bit == "1" else 1 - one
    assert 10 ** log_probability(np.array([ord("a")]), levels_of(["aaa"], 0))[0] == pytest.approx(p)


def test_mixture_equals_its_definition(spark):
    training, held = ["abab", "abb", "ba", None], ["abba", "cab", ""]
    frames = [spark.createDataFrame([(t,) for t in texts], "text string") for texts in (held, training)]
    got = {r.string: r for r in string_scores(*frames, depth=2).collect()}
    occurrences = Counter(strings_of(held, 2))
    assert {s: r.asked for s, r in got.items()} == occurrences
    for string, r in got.items():
        assert r.log == pytest.approx(by_definition(training, 2, string))


@pytest.mark.parametrize("depth", [1, 3, 5])
def test_groups_of_strings_give_the_whole_model(spark, data_root, depth):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text")
    texts = [r.text for r in docs.collect()]
    got = string_scores(docs, docs, depth).toPandas()
    assert np.allclose(got["log"], log_probability(got["string"].to_numpy(), levels_of(texts, depth)))


def test_pieces_hold_whole_groups():
    near = np.repeat([5, 1, 7, 2], [3, 8, 1, 4])
    table = pa.table({"near": near, "string": np.arange(16), "n": np.ones(16, int), "asked": np.ones(16, int)})
    for rows in (1, 3, 5, 16):
        pieces = [p[0] for p in _whole_groups(iter(table.to_batches(rows)), least=3)]
        assert np.concatenate(pieces).tolist() == list(range(16))
        assert sum(len(set(near[p])) for p in pieces) == 4


def test_lookups_inside_tasks_change_no_score(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("doc_id % 4 = 0")
    frames = [
        score_texts(docs, docs.where("doc_id % 8 = 0"), common_strings=s, common_words=w).toPandas().sort_values("doc_id")
        for s, w in ((1 << 20, 1 << 16), (500, 10), (0, 0))
    ]
    for other in frames[1:]:
        assert np.allclose(frames[0], other)


@pytest.mark.parametrize("common", [0, 3])
def test_word_scores(spark, common):
    rows = [(i, t) for i, t in enumerate(["The cat the dog", "the the", None, "", "new\x0bword cat", "x " * 3000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, docs.where("doc_id < 4"), common_words=common).collect()}
    lower = {i: [*WORD.findall((t or "").lower()), None] for i, t in rows}
    c = Counter(w for i in range(4) for w in lower[i])
    n, v = sum(c.values()), len(c)
    assert set(got) == set(lower)
    for i, words in lower.items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(c[w] > 0 for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((c[w] + 1) / (n + v + 1)) for w in words))
    assert got[2].score == got[3].score


def test_longer_contexts_help_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    held, training = docs.where("doc_id % 5 = 0"), docs.where("doc_id % 5 != 0")
    sums = [score_texts(held, training, depth=d).selectExpr("sum(score)", "count(*)").first() for d in (1, 4)]
    assert sums[1][0] > 0.9 * sums[0][0] and sums[1][1] == held.count()
    untrained = score_texts(held.limit(3), docs.where("doc_id < 0")).collect()
    assert len(untrained) == 3 and all(r.n_known == 0 for r in untrained)


def test_every_row_has_its_own_score(spark):
    rows = [(1, "the cat"), (1, "the cat"), (1, "a dog barks"), (None, "new words"), (None, "the")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = score_texts(docs, docs.limit(2), common_words=1).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 2), (0, 3), (1, 3), (1, 3), (1, 4)]
