"""How much of the search log the encyclopedia's title vocabulary covers.

The vocabulary is every title split on tab and '_', empty pieces dropped,
lower-cased, as a *set*. Query word occurrences are marked found or missing
by an equi-join on the word against that set, and a search - all rows that
share ``(user_id, query_time)``, nulls equal - is found when any (or all) of
its occurrences are.

Scale notes. The vocabulary is deduplicated before the join, so a repeated
title never multiplies rows and the lookup side has one row per key; its
size grows with the title corpus, so it is never forced into a broadcast.
Very common words would each land in one task of the join. The vocabulary is
therefore stored first, as files of known size. A small one is sent to all
tasks, and no word is moved; with a large one both sides of the join are plain
shuffles, whose large partitions adaptive execution splits at run time. The log
is read once. Search verdicts are ``bool_or`` / ``bool_and`` aggregates, combined
map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.classify import percent
from quarry.functions.text import vocab_words
from quarry.functions.time import day_label
from quarry.operators.ranking import top_k
from quarry.plans.sql_parts import (
    DAY,
    LOG_CTE,
    percent as _pct,
    query_words as _qw,
    vocab_words as _vw,
)
from quarry.plans.titles import CLEANED_TITLES_SQL, clean_titles
from quarry.plans.words import is_stop_word, word_occurrences
from quarry.session import scratch_dir, stored

SEARCH = ["user_id", "query_time"]


def vocabulary(titles: DataFrame) -> DataFrame:
    """Distinct lower-cased title words: ``word``."""
    return titles.select(F.explode(vocab_words("title")).alias("word")).distinct()


def _lookup(words: DataFrame, vocab: DataFrame, how: str) -> DataFrame:
    """Join word occurrences to the stored, one-row-per-word ``vocab``, with ``_hit`` where it is kept."""
    known = stored(vocab.select("word"), scratch_dir(vocab.sparkSession, "vocabulary"))
    return words.join(known.withColumn("_hit", F.lit(True)), "word", how)


def mark_words(words: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add ``found`` to every word occurrence (existence join, no fan-out)."""
    return _lookup(words, vocab, "left").withColumn("found", F.coalesce("_hit", F.lit(False))).drop("_hit")


def mark_query_words(log: DataFrame, titles: DataFrame) -> DataFrame:
    """Every query word occurrence with whether the vocabulary holds it."""
    marked = mark_words(word_occurrences(log, *SEARCH), vocabulary(titles))
    return marked.select("user_id", "query_time", "word", "found")


def found_query_words(log: DataFrame, titles: DataFrame) -> DataFrame:
    """Occurrences of words that some title holds (semi join, repeats kept)."""
    words = word_occurrences(log, *SEARCH)
    return _lookup(words, vocabulary(titles), "left_semi").select(*SEARCH, "word")


def missing_query_words(log: DataFrame, titles: DataFrame) -> DataFrame:
    """Occurrences of words that no title holds (anti join, repeats kept)."""
    words = word_occurrences(log, *SEARCH)
    return _lookup(words, vocabulary(titles), "left_anti").select(*SEARCH, "word")


def verdicts(marked: DataFrame) -> DataFrame:
    """Per search with words: whether any and whether all words were found."""
    return marked.groupBy(*SEARCH).agg(
        F.bool_or("found").alias("found_any"), F.bool_and("found").alias("found_all")
    )


def search_verdicts(log: DataFrame, titles: DataFrame) -> DataFrame:
    return verdicts(mark_words(word_occurrences(log, *SEARCH), vocabulary(titles)))


def coverage_shares(v: DataFrame, found: str = "found_any") -> DataFrame:
    """One row: searches, found searches and both shares (null on no input)."""
    agg = v.agg(F.count(F.lit(1)).alias("n_searches"), F.count_if(F.col(found)).alias("n_found"))
    return agg.select(
        F.col("n_searches").cast("long"),
        F.col("n_found").cast("long"),
        percent("n_found", "n_searches").alias("pct_found"),
        percent(F.col("n_searches") - F.col("n_found"), "n_searches").alias("pct_not_found"),
    )


def title_coverage(log: DataFrame, titles: DataFrame, match: str = "any") -> DataFrame:
    """Share of searches with any (``match='any'``) or all words found."""
    if match not in ("any", "all"):
        raise ValueError("match must be 'any' or 'all'")
    return coverage_shares(search_verdicts(log, titles), f"found_{match}")


def coverage_per_day(log: DataFrame, titles: DataFrame) -> DataFrame:
    """Per day: searches with words, found searches and the found share."""
    v = search_verdicts(log, titles).withColumn("day", day_label("query_time"))
    return (
        v.groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_searches"), F.count_if("found_any").alias("n_found"))
        .withColumn("pct_found", percent("n_found", "n_searches"))
    )


def top_missing_words(log: DataFrame, titles: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent query words that no title holds."""
    counts = word_occurrences(log).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.join(vocabulary(titles), "word", "left_anti")
    return top_k(counts, k, [F.desc("n"), F.asc("word")]).select("word", "n", "rank")


def title_coverage_no_stopwords(log: DataFrame, titles: DataFrame, stop_words: list[str]) -> DataFrame:
    """Coverage after stop words leave the queries and the titles."""
    words = word_occurrences(log, *SEARCH).where(~is_stop_word(F.col("word"), stop_words))
    vocab = vocabulary(clean_titles(titles, stop_words))
    return coverage_shares(verdicts(mark_words(words, vocab))).drop("pct_not_found")


# ----------------------------------------------------------------------------
# The same analyses stated in plain SQL over the stored tables.

_MARKED = f"""
{LOG_CTE},
words AS (SELECT user_id, query_time, unnest({_qw()}) AS word FROM log),
vocab AS (SELECT DISTINCT unnest({_vw()}) AS word FROM title_lines),
marked AS (
  SELECT w.user_id, w.query_time, w.word, v.word IS NOT NULL AS found
  FROM words w LEFT JOIN vocab v ON w.word = v.word),
verdicts AS (
  SELECT user_id, query_time, bool_or(found) AS found_any, bool_and(found) AS found_all
  FROM marked GROUP BY 1, 2)
"""


def _coverage_sql(found: str) -> str:
    return f"""
WITH {_MARKED}, c AS (SELECT count(*) AS n_searches, count(*) FILTER (WHERE {found}) AS n_found FROM verdicts)
SELECT n_searches, n_found, {_pct('n_found', 'n_searches')} AS pct_found,
  {_pct('n_searches - n_found', 'n_searches')} AS pct_not_found FROM c
"""


TITLE_COVERAGE_ANY_SQL = _coverage_sql("found_any")

TITLE_COVERAGE_ALL_SQL = _coverage_sql("found_all")

MARK_QUERY_WORDS_SQL = f"WITH {_MARKED} SELECT user_id, query_time, word, found FROM marked"

FOUND_QUERY_WORDS_SQL = f"WITH {_MARKED} SELECT user_id, query_time, word FROM marked WHERE found"

MISSING_QUERY_WORDS_SQL = f"WITH {_MARKED} SELECT user_id, query_time, word FROM marked WHERE NOT found"

SEARCH_VERDICTS_SQL = f"WITH {_MARKED} SELECT user_id, query_time, found_any, found_all FROM verdicts"

COVERAGE_PER_DAY_SQL = f"""
WITH {_MARKED}, d AS (
  SELECT {DAY} AS day, count(*) AS n_searches, count(*) FILTER (WHERE found_any) AS n_found
  FROM verdicts GROUP BY 1)
SELECT day, n_searches, n_found, {_pct('n_found', 'n_searches')} AS pct_found FROM d
"""

TOP_MISSING_WORDS_SQL = f"""
WITH {_MARKED}, c AS (SELECT word, count(*) AS n FROM marked WHERE NOT found GROUP BY 1),
r AS (SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank FROM c)
SELECT word, n, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 100
"""

TITLE_COVERAGE_NO_STOPWORDS_SQL = f"""
WITH {LOG_CTE},
words AS (SELECT user_id, query_time, unnest({_qw()}) AS word FROM log),
kept AS (SELECT * FROM words WHERE word NOT IN (SELECT word FROM stop_words)),
clean AS ({CLEANED_TITLES_SQL}),
vocab AS (SELECT DISTINCT unnest({_vw()}) AS word FROM clean),
verdicts AS (
  SELECT k.user_id, k.query_time, bool_or(v.word IS NOT NULL) AS found
  FROM kept k LEFT JOIN vocab v ON k.word = v.word GROUP BY 1, 2),
c AS (SELECT count(*) AS n_searches, count(*) FILTER (WHERE found) AS n_found FROM verdicts)
SELECT n_searches, n_found, {_pct('n_found', 'n_searches')} AS pct_found FROM c
"""
