"""Tokenisers and word-level column expressions.

Three tokenisers coexist on purpose, because the analyses disagree on what a
word is:

* query words split on the space character and drop empty pieces,
* title words split on ``_`` (and, for the vocabulary, also on tab) and drop
  empty pieces,
* title *segments* split on ``_`` and keep empty pieces, so that cleaning a
  title preserves its layout, and query *tokens* split on runs of whitespace.

All of them are built from JVM-side expressions (``split``, ``array_remove``,
``lower``, ``filter``) so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's ``str.split()`` sees it: Unicode White_Space plus the
# four ASCII information separators.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

# Separators of the three word definitions.
QUERY_SEPARATOR = " "
TITLE_SEPARATOR = "_"
VOCAB_SEPARATORS = "[\t_]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_case(c: Column | str) -> Column:
    """Lower-case by Unicode default rules (locale independent)."""
    return F.lower(_col(c))


def query_words(query: Column | str) -> Column:
    """Lower-cased query words: split on ' ', empty pieces dropped.

    Punctuation stays part of a word and repeats are kept. A null query gives
    a null array, which ``explode`` turns into no rows.
    """
    return F.array_remove(F.split(fold_case(query), QUERY_SEPARATOR), "")


def raw_query_words(query: Column | str) -> Column:
    """Query words with their case kept."""
    return F.array_remove(F.split(_col(query), QUERY_SEPARATOR), "")


def title_words(title: Column | str) -> Column:
    """Title words with case kept: split on '_', empty pieces dropped.

    Tabs are ordinary characters here and stay inside words.
    """
    return F.array_remove(F.split(_col(title), TITLE_SEPARATOR), "")


def vocab_words(title: Column | str) -> Column:
    """Lower-cased title words for vocabulary lookups: split on tab and '_'."""
    return F.array_remove(F.split(fold_case(title), VOCAB_SEPARATORS), "")


def title_segments(title: Column | str) -> Column:
    """Title segments split on '_' with empty segments kept."""
    return F.split(_col(title), TITLE_SEPARATOR)


def whitespace_tokens(text: Column | str) -> Column:
    """Tokens split on runs of whitespace, as Python's ``str.split()``."""
    return F.array_remove(F.split(_col(text), WHITESPACE_RUN), "")


def normalised_query(query: Column | str) -> Column:
    """Query words joined by single spaces; null when the query has none."""
    words = query_words(query)
    return F.when(F.size(words) > 0, F.array_join(words, " "))


def word_count(query: Column | str) -> Column:
    """Number of non-empty space-separated pieces; 0 for null or blank."""
    return F.when(_col(query).isNull(), 0).otherwise(F.size(raw_query_words(query))).cast("int")


def remove_stopwords(tokens: Column, stop_words: Iterable[str]) -> Column:
    """Drop tokens whose lower-cased form is an entry of ``stop_words``.

    Entries are compared exactly as written, so a capitalised entry never
    matches. Order, case and repeats of the remaining tokens are kept. The
    list is a literal set (``InSet``), so each lookup is a hash probe.
    """
    stops = sorted(set(stop_words))
    if not stops:
        return tokens
    return F.filter(tokens, lambda w: ~fold_case(w).isin(stops))


def strip_query(query: Column | str, stop_words: Iterable[str]) -> Column:
    """Query with stop words removed and the rest joined by single spaces.

    A null query stays null; a query left without tokens becomes ''.
    """
    q = _col(query)
    return F.when(
        q.isNotNull(),
        F.array_join(remove_stopwords(whitespace_tokens(q), stop_words), " "),
    )


def strip_title(title: Column | str, stop_words: Iterable[str]) -> Column:
    """Title with stop segments removed, layout ('_', empty segments) kept."""
    return F.array_join(remove_stopwords(title_segments(title), stop_words), "_")


def search_key(user_id: Column | str = "user_id", time: Column | str = "query_time") -> Column:
    """Text form of a search's identity, ``<user>@@<time>``, for text outputs.

    Inside Spark a search is grouped on the two columns directly; this form
    is only for writing keys out.
    """
    parts = [F.coalesce(c.cast("string"), F.lit("")) for c in (_col(user_id), _col(time))]
    return F.concat_ws("@@", *parts)
