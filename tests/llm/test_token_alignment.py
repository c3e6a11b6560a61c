"""Aligned tokens of two vocabularies against a direct comparison of all token ranges."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import token_alignment
from quarry.llm.token_alignment import align_tokens, count_links, weigh_links

TEXTS = [
    "The cat's whiskers, 12345 of them!",
    "naïve Straße – ὀδός 東京\n\n  two  spaces\tand a tab ",
    "<|endoftext|> and </s> are plain text here",
    "a",
    " ",
    "",
    None,
    "▁ is a piece mark, so this text cannot be spelled again",
    "The cat's whiskers, 12345 of them!",
    "x" * 5000 + " " + "long words " * 3000,
]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def _tokens(text, folder):
    """Both sides' ``(id, start, end)`` over the bytes of the text with a space before it."""
    import sentencepiece

    whole = f" {text}".encode()
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a = [(i, len(plain.id_to_token(i))) for i in plain.encode(f" {text}", add_special_tokens=False).ids]
    b = [(i, 1 if model.is_byte(i) else len(model.id_to_piece(i).replace("▁", " ").encode())) for i in model.encode(text)]
    placed = []
    for side in (a, b):
        end, out = 0, []
        for i, size in side:
            out.append((i, end, end + size))
            end += size
        assert end == len(whole)
        placed.append(out)
    return placed


def _expected(text, folder):
    a, b = _tokens(text, folder)
    links = Counter((i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f))
    groups, ends = [], sorted({e for *_, e in a} & {e for *_, e in b})
    for start, stop in zip([0, *ends], ends):
        groups.append("|".join(",".join(str(i) for i, s, _ in side if start <= s < stop) for side in (a, b)))
    return len(a), len(b), len(groups), ";".join(groups), links


def test_equals_direct_comparison(spark, folder):
    rows = [(i, text, "extra") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string")
    aligned = align_tokens(docs, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model").cache()
    counts = count_links(aligned).cache()
    found = {r.doc_id: r for r in weigh_links(aligned, counts).collect()}
    spelled = [i for i, text in enumerate(TEXTS[:-1]) if text and not text.startswith("▁")]
    wanted = {i: _expected(TEXTS[i], folder) for i in spelled}
    for i in range(len(TEXTS) - 1):
        row = found[i]
        if i not in wanted:
            assert (row.n_a, row.n_b, row.n_groups, row.groups, row.n_links, row.n_best, row.count_sum) == (0, 0, 0, "", 0, 0, 0)
        else:
            assert (row.n_a, row.n_b, row.n_groups, row.groups) == wanted[i][:4]
            assert row.n_links == wanted[i][4].total()
    assert found[0][1:] == found[8][1:]

    # Corpus-wide counts, with the long text's own links as they were found.
    table = Counter()
    for r in aligned.select("doc_id", F.explode("links").alias("link")).select("doc_id", *token_alignment.link_ids("link")).collect():
        if r.doc_id == len(TEXTS) - 1:
            table[r.a_id, r.b_id] += 1
    for _, _, _, _, links in wanted.values():
        table += links
    most = Counter()
    for (_, b), n in table.items():
        most[b] = max(most[b], n)
    assert {(r.a_id, r.b_id): (r.n, r.best) for r in counts.collect()} == {k: (n, n == most[k[1]]) for k, n in table.items()}
    for i, (*_, links) in wanted.items():
        assert found[i].count_sum == sum(n * table[k] for k, n in links.items())
        assert found[i].n_best == sum(n for k, n in links.items() if table[k] == most[k[1]])
    by_blocks = {r.doc_id: r for r in weigh_links(aligned, counts, block=7).collect()}
    assert by_blocks == found


def test_missing_and_repeated_ids_keep_their_rows(spark, folder):
    docs = spark.createDataFrame([(None, "one"), (None, "two words"), (1, "one"), (1, "three more words")], "doc_id long, text string")
    aligned = align_tokens(docs, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model").cache()
    found = weigh_links(aligned, count_links(aligned)).collect()
    assert sorted((str(r.doc_id), r.n_groups) for r in found) == [("1", 1), ("1", 3), ("None", 1), ("None", 2)]


def test_empty_table(spark, folder):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = align_tokens(docs, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")
    assert weigh_links(aligned, count_links(aligned)).count() == 0
