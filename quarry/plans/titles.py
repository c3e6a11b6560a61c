"""Analyses of the encyclopedia title list.

A title word here is a piece of the title split on '_', empty pieces
dropped, with case and every other character (tabs included) kept. The
coverage analyses use a different, lower-cased vocabulary that also splits
on tabs (see :mod:`quarry.plans.coverage`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.classify import initial_bucket
from quarry.functions.text import strip_title, title_words, vocab_words
from quarry.operators.ranking import global_rank, head_per_group
from quarry.operators.relational import count_by, drop_empty, share_of_total, with_total
from quarry.plans.sql_parts import (
    initial_bucket as _bucket,
    percent as _pct,
    title_words as _tw,
    unicode_lower as _lower,
    vocab_words as _vw,
)


def title_word_rows(titles: DataFrame, *keep: str) -> DataFrame:
    """One row per title word occurrence."""
    return titles.select(*keep, F.explode(title_words("title")).alias("word"))


def initial_histogram(titles: DataFrame) -> DataFrame:
    """Title words per initial bucket and their share: ``bucket, n, pct``."""
    buckets = count_by(title_word_rows(titles), initial_bucket("word").alias("bucket"))
    return share_of_total(buckets)


def initial_histogram_report(titles: DataFrame) -> DataFrame:
    """The histogram in bucket byte order with a closing total row."""
    return with_total(initial_histogram(titles))


def sampled_histogram(titles: DataFrame, n: int, by=("src_file",), order=("line_no",)) -> DataFrame:
    """The histogram over the first ``n`` lines of every title file.

    The sample is taken on lines before they are split into words, and Spark
    trims each group to ``n`` rows inside every map task before shuffling.
    """
    sample = head_per_group(titles, n, list(by), list(order))
    return initial_histogram(sample)


def lexicon(titles: DataFrame) -> DataFrame:
    """Distinct title words (exact comparison) with their byte-order position."""
    words = title_word_rows(titles).select("word").distinct()
    return global_rank(words, ["word"], name="ord").select("word", "ord")


def lexicon_with_duplicates(titles: DataFrame) -> DataFrame:
    """Every title word occurrence, globally sorted and numbered.

    The sort key ends with the occurrence's position (file, line, place in
    the title), so even a word that makes up a large share of all words is
    spread over several range partitions instead of one task.
    """
    words = titles.select(
        "src_file", "line_no", F.posexplode(title_words("title")).alias("pos", "word")
    )
    ranked = global_rank(words, ["word", "src_file", "line_no", "pos"], name="ord")
    return ranked.select("ord", "word")


def clean_titles(titles: DataFrame, stop_words: list[str]) -> DataFrame:
    """Titles with stop segments removed; titles left empty are dropped."""
    return drop_empty(titles.withColumn("title", strip_title("title", stop_words)), "title")


def strip_title_stopwords(titles: DataFrame, stop_words: list[str]) -> DataFrame:
    return clean_titles(titles, stop_words).select("src_file", "line_no", "title")


def lexicon_without_stopwords(titles: DataFrame, stop_words: list[str]) -> DataFrame:
    return lexicon(clean_titles(titles, stop_words))


def initial_histogram_no_stopwords(titles: DataFrame, stop_words: list[str]) -> DataFrame:
    return initial_histogram(clean_titles(titles, stop_words))


def title_word_frequency(titles: DataFrame) -> DataFrame:
    """Lower-cased title words (split on tab and '_') by frequency."""
    words = titles.select(F.explode(vocab_words("title")).alias("word"))
    counts = count_by(words, "word")
    return global_rank(counts, [F.desc("n"), F.asc("word")]).select("word", "n", "rank")


def title_duplicates(titles: DataFrame) -> DataFrame:
    """Titles occurring on two or more lines, with their line and file counts."""
    per_file = titles.groupBy("title", "src_file").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("title")
        .agg(F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).alias("n_files"))
        .where(F.col("n") >= 2)
    )



def title_prefix_index(titles: DataFrame) -> DataFrame:
    """Every distinct title with the lower-cased word that starts it, for query completion."""
    first = titles.select(F.get(vocab_words("title"), F.lit(0)).alias("word"), "title")
    return first.where(F.col("word").isNotNull()).distinct()


# ----------------------------------------------------------------------------
# The same analyses stated in plain SQL over the stored tables.


def _histogram_sql(source: str) -> str:
    return f"""
WITH src AS ({source}), w AS (SELECT unnest({_tw()}) AS word FROM src),
b AS (SELECT {_bucket()} AS bucket, count(*) AS n FROM w GROUP BY 1),
t AS (SELECT bucket, n, CAST(sum(n) OVER () AS BIGINT) AS total FROM b)
SELECT bucket, n, {_pct('n', 'total')} AS pct FROM t
"""


def _sample_sql(n: int) -> str:
    return (
        "SELECT title FROM (SELECT title, row_number() OVER "
        f"(PARTITION BY src_file ORDER BY line_no) AS pos FROM title_lines) WHERE pos <= {n}"
    )


CLEANED_TITLES_SQL = f"""
SELECT src_file, line_no, title FROM (
  SELECT src_file, line_no, array_to_string(list_filter(string_split(title, '_'),
    lambda x: NOT list_contains(s.stops, {_lower('x')})), '_') AS title
  FROM title_lines, (SELECT list(word) AS stops FROM stop_words) s)
WHERE title <> ''
"""

INITIAL_HISTOGRAM_SQL = _histogram_sql("SELECT title FROM title_lines")

INITIAL_HISTOGRAM_REPORT_SQL = f"""
WITH h AS ({INITIAL_HISTOGRAM_SQL}),
body AS (SELECT CAST(row_number() OVER (ORDER BY bucket) AS INTEGER) AS ord, bucket, n, pct FROM h)
SELECT ord, bucket, n, pct FROM body
UNION ALL
SELECT CAST(coalesce(max(ord), 0) + 1 AS INTEGER), 'total', CAST(coalesce(sum(n), 0) AS BIGINT), sum(pct)
FROM body
"""

SAMPLED_HISTOGRAM_50_SQL = _histogram_sql(_sample_sql(50))

SAMPLED_HISTOGRAM_1000_SQL = _histogram_sql(_sample_sql(1000))

LEXICON_SQL = f"""
WITH d AS (SELECT DISTINCT unnest({_tw()}) AS word FROM title_lines)
SELECT word, row_number() OVER (ORDER BY word) AS ord FROM d
"""

LEXICON_WITH_DUPLICATES_SQL = f"""
WITH w AS (SELECT unnest({_tw()}) AS word FROM title_lines)
SELECT row_number() OVER (ORDER BY word) AS ord, word FROM w
"""

STRIP_TITLE_STOPWORDS_SQL = CLEANED_TITLES_SQL

LEXICON_WITHOUT_STOPWORDS_SQL = f"""
WITH c AS ({CLEANED_TITLES_SQL}), d AS (SELECT DISTINCT unnest({_tw()}) AS word FROM c)
SELECT word, row_number() OVER (ORDER BY word) AS ord FROM d
"""

INITIAL_HISTOGRAM_NO_STOPWORDS_SQL = _histogram_sql(CLEANED_TITLES_SQL)

TITLE_WORD_FREQUENCY_SQL = f"""
WITH w AS (SELECT unnest({_vw()}) AS word FROM title_lines),
c AS (SELECT word, count(*) AS n FROM w GROUP BY 1)
SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank FROM c
"""

TITLE_DUPLICATES_SQL = """
SELECT title, count(*) AS n, count(DISTINCT src_file) AS n_files
FROM title_lines GROUP BY 1 HAVING count(*) >= 2
"""

TITLE_PREFIX_INDEX_SQL = f"""
WITH t AS (SELECT DISTINCT title FROM title_lines)
SELECT {_vw('title')}[1] AS word, title FROM t WHERE len({_vw('title')}) > 0
"""
