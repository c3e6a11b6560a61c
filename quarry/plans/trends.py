"""Which changes are real: words whose demand changed level, and daily rates with intervals."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.classify import has_click
from quarry.functions.time import day_label, strict_day
from quarry.plans.sql_parts import DAY, LOG_CTE, query_words as _qw, strict_day as _strict_day
from quarry.plans.words import word_occurrences
from quarry.session import scratch_dir, stored

NEARLY = 1e-6
DRAWS = 4_000
# Cells of the matrices that one task computes at once.
CELLS = 2_000_000


def _part(k: np.ndarray, total: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """How much better ``k`` of ``total`` fits its own rate than ``rate``, as a log-likelihood.

    Written with the small difference of both rates, so that large totals do not cancel.
    """
    own = k / total
    with np.errstate(divide="ignore", invalid="ignore"):
        used = np.where(k > 0, k * np.log(own / rate), 0.0)
        return used + np.where(k < total, (total - k) * np.log1p((rate - own) / (1 - rate)), 0.0)


def _changes(days: np.ndarray, totals: np.ndarray):
    """The best division of each word's days; ``totals`` are all words' uses on ``days``."""
    before = np.cumsum(totals)[:-1]
    after = totals.sum() - before

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, CELLS // len(days))
            for rows in (batch.slice(start, step) for start in range(0, batch.num_rows, step)):
                day, n = rows.column("days"), rows.column("counts")
                uses = np.zeros((rows.num_rows, len(days)), np.int64)
                place = np.searchsorted(days, day.flatten().cast(pa.int32()).to_numpy())
                np.add.at(uses, (np.repeat(np.arange(len(uses)), day.value_lengths()), place), n.flatten().to_numpy())
                k1 = np.cumsum(uses, axis=1)[:, :-1]
                k = uses.sum(axis=1)
                rate = (k / totals.sum())[:, None]
                score = 2 * (_part(k1, before, rate) + _part(k[:, None] - k1, after, rate))
                best = (score >= score.max(axis=1)[:, None] - NEARLY).argmax(axis=1)
                word = np.arange(len(uses))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("word"),
                        pa.array(days[1:][best].astype(np.int32)).cast(pa.date32()),
                        pa.array(k),
                        pa.array(100 * k1[word, best] / before[best]),
                        pa.array(100 * (k - k1[word, best]) / after[best]),
                        pa.array(score[word, best]),
                    ],
                    ["word", "change_day", "n", "pct_before", "pct_after", "score"],
                )

    return run


def word_demand_changes(log: DataFrame) -> DataFrame:
    """The day on which each word's share of all uses changed most clearly.

    A use is a user's first search of a day with the word, so nobody moves a share by
    repeating a search. Every day after the first is tried; ``score`` compares one
    share for all days with one share before and one from the day on. Output: ``word,
    change_day, n, pct_before, pct_after, score``; the earliest of equally good days.
    The driver holds one number per calendar day.
    """
    date = strict_day(day_label("query_time")).alias("day")
    dated = log.where("user_id is not null").select("user_id", "query", date).where("day is not null")
    uses = word_occurrences(dated, "user_id", "day").distinct()
    counts = uses.groupBy("word", "day").agg(F.count(F.lit(1)).alias("n"))
    history = counts.groupBy("word").agg(F.collect_list(F.struct("day", "n")).alias("uses"))
    # Stored, as the days' totals must be known before any word is compared with them.
    history = stored(history, scratch_dir(log.sparkSession, "word-demand"))
    by_day = history.select(F.inline("uses")).groupBy("day").agg(F.sum("n").alias("n")).toArrow().sort_by("day")
    schema = "word string, change_day date, n bigint, pct_before double, pct_after double, score double"
    if by_day.num_rows < 2:
        return log.sparkSession.createDataFrame([], schema)
    history = history.select("word", F.col("uses.day").alias("days"), F.col("uses.n").alias("counts"))
    days = by_day["day"].combine_chunks().cast(pa.int32()).to_numpy()
    return history.mapInArrow(_changes(days, by_day["n"].to_numpy()), schema)


def _interval(classes: pd.DataFrame) -> pd.DataFrame:
    """One day's share of clicked rows with the middle 95 % of the shares of ``DRAWS`` draws.

    Users with equally many rows and clicks form a class, whose weights add up to one
    Poisson number with its size as mean.
    """
    classes = classes.sort_values(["rows", "clicks"])
    day = classes["day"].iloc[0]
    rng = np.random.default_rng(zlib.crc32(str(day).encode()))
    rows, clicks = np.zeros(DRAWS), np.zeros(DRAWS)
    step = max(1, CELLS // DRAWS)
    for start in range(0, len(classes), step):
        part = classes.iloc[start : start + step]
        weights = rng.poisson(part["users"], (DRAWS, len(part))).astype(float)
        rows += weights @ part["rows"].to_numpy(float)
        clicks += weights @ part["clicks"].to_numpy(float)
    shares = np.sort(100 * clicks[rows > 0] / rows[rows > 0])
    tail = int(0.025 * len(shares))
    n_rows, n_clicks = ((classes[name] * classes["users"]).sum() for name in ("rows", "clicks"))
    return pd.DataFrame(
        {"day": [day], "n_rows": [n_rows], "pct": [100 * n_clicks / n_rows], "low": [shares[tail]], "high": [shares[-1 - tail]]}
    )


def success_rate_error_bars(log: DataFrame) -> DataFrame:
    """Each day's share of clicked rows with a 95 % interval: ``day, n_rows, pct, low, high``.

    The interval says how far the share would move if other users of the same kind had
    come that day. Whole users are drawn, since one user's clicks are alike.
    """
    per_user = log.groupBy(day_label("query_time").alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(has_click()).alias("clicks")
    )
    classes = per_user.groupBy("day", "rows", "clicks").agg(F.count(F.lit(1)).alias("users"))
    return classes.groupBy("day").applyInPandas(_interval, "day string, n_rows bigint, pct double, low double, high double")


# ----------------------------------------------------------------------------
# Changes of demand stated in plain SQL over the stored table.


def _l(k: str, total: str) -> str:
    return (
        f"(CASE WHEN {k} > 0 THEN {k} * ln({k} / {total}) ELSE 0 END"
        f" + CASE WHEN {k} < {total} THEN ({total} - {k}) * ln(({total} - {k}) / {total}) ELSE 0 END)"
    )


WORD_DEMAND_CHANGES_SQL = f"""
WITH {LOG_CTE},
r AS (SELECT user_id, CAST({_strict_day(DAY)} AS DATE) AS day, {_qw()} AS words FROM log WHERE user_id IS NOT NULL),
u AS (SELECT DISTINCT unnest(words) AS word, user_id, day FROM r WHERE day IS NOT NULL),
c AS (SELECT word, day, count(*) AS n FROM u GROUP BY 1, 2),
t AS (SELECT day, sum(n)::DOUBLE AS n FROM c GROUP BY 1),
d AS (SELECT day, sum(n) OVER (ORDER BY day) - n AS t1, sum(n) OVER () AS t FROM t),
k AS (SELECT word, sum(n)::DOUBLE AS k FROM c GROUP BY 1),
s AS (SELECT k.word, k.k, d.day, d.t1, d.t - d.t1 AS t2, d.t,
        coalesce(sum(c.n) OVER (PARTITION BY k.word ORDER BY d.day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::DOUBLE AS k1
      FROM k CROSS JOIN d LEFT JOIN c ON c.word = k.word AND c.day = d.day),
v AS (SELECT *, 2 * ({_l('k1', 't1')} + {_l('(k - k1)', 't2')} - {_l('k', 't')}) AS score FROM s WHERE t1 > 0),
b AS (SELECT *, max(score) OVER (PARTITION BY word) AS best FROM v)
SELECT word, min(day) AS change_day, CAST(arg_min(k, day) AS BIGINT) AS n, arg_min(100 * k1 / t1, day) AS pct_before,
       arg_min(100 * (k - k1) / t2, day) AS pct_after, arg_min(score, day) AS score
FROM b WHERE score >= best - {NEARLY} GROUP BY word
"""
