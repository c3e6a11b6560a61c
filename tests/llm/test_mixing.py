"""Mixing rates: held-out accuracy of the domains, and totals that meet the targets."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.mixing import domain_shares, domains_of_labels, fit_rates, learn_domains
from quarry.llm.queries import mixing_rates_of_documents


def test_domains_and_rates(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = domains_of_labels(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"))
    model = learn_domains(docs, labels.where("doc_id % 4 != 0"))
    shares = domain_shares(docs, model).checkpoint()
    toxic = F.get("domains", F.lit(model.domains.index("toxic"))) > 0.5
    held = shares.join(labels.where("doc_id % 4 = 0 and domain is not null"), "doc_id")
    right = held.select(F.avg((toxic == (F.col("domain") == "toxic")).cast("int"))).first()[0]
    assert right > 0.97
    wanted = [3e6, 1e6, 0.0]
    rated = fit_rates(shares, wanted)
    totals = rated.agg(*[F.sum(F.col("rate") * F.col("n_tokens") * F.get("domains", F.lit(d))) for d in range(3)]).first()
    assert list(totals)[:2] == pytest.approx(wanted[:2], rel=0.02) and totals[2] < 2e4
    assert rated.where("rate < 0").count() == 0


def _shares(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, n_tokens long, domains array<double>")


def test_rates_equal_long_plain_descent(spark):
    rng = np.random.default_rng(5)
    first = rng.integers(0, 101, 40) / 100
    tokens = rng.integers(1, 500, 40)
    p = np.stack([first, 1 - first], 1)
    rows = [(i, int(n), row.tolist()) for i, (n, row) in enumerate(zip(tokens, p))]
    present = p.T @ tokens
    for wanted in (present * [0.5, 1.5], present * [2, 0.7], present):
        rate = np.ones(40)
        for _ in range(20_000):
            rate = np.maximum(0, rate - p @ ((p.T @ (rate * tokens) - wanted) / present))
        assert p.T @ (rate * tokens) == pytest.approx(wanted, rel=1e-3)
        found = {r.doc_id: r.rate for r in fit_rates(_shares(spark, rows), wanted.tolist()).collect()}
        fitted = np.array([found[i] for i in range(40)])
        assert p.T @ (fitted * tokens) == pytest.approx(wanted, rel=1e-3) and fitted.min() >= 0


def test_targets_out_of_reach_are_logged(spark, caplog):
    rows = [(1, 100, [0.5, 0.5]), (2, 100, [0.5, 0.5]), (3, 0, [0.5, 0.5])]
    rates = [r.rate for r in fit_rates(_shares(spark, rows), [100.0, 0.0]).collect()]
    assert rates == pytest.approx([0.5] * 3, abs=0.02)
    assert "No rates meet the targets" in caplog.text


def test_odd_rows(spark):
    rows = [(1, "good good"), (2, "bad bad"), (3, None), (4, ""), (None, "good"), (5, "good " * 20000), (1, "good good")] + [
        (i, "good" if i % 2 else "bad") for i in range(10, 30)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("text").startswith("good"), "a").when(F.col("text") != "", "b").alias("domain"))
    model = learn_domains(docs, labels)
    rated = fit_rates(domain_shares(docs, model), [10.0, 10.0]).collect()
    assert len(rated) == len(rows) and all(r.rate >= 0 and abs(sum(r.domains) - 1) < 0.02 for r in rated)
    empty = docs.where("doc_id < 0")
    assert fit_rates(domain_shares(empty, model), [1.0, 1.0]).collect() == []
    with pytest.raises(ValueError):
        learn_domains(empty, labels)


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_rates_without_labels(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = mixing_rates_of_documents(spark, str(tmp_path)).collect()
    assert [(r.doc_id, round(r.high, 2)) for r in sorted(found)] == [(d, 0.33) for d, _ in rows]
