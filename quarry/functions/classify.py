"""Small classifiers and numeric helpers used across the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = "number"
SYMBOL = "symbol"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def initial_bucket(word: Column | str) -> Column:
    """Histogram bucket of a word's first character.

    An ASCII digit gives 'number', an ASCII letter gives that letter
    upper-cased, anything else ('É', 'ß', quotes, brackets) gives 'symbol'.
    The character is classified before upper-casing, because 'ß' would turn
    into 'SS' and dotless 'ı' into 'I'. Single-character range tests keep
    this in generated code rather than a regex.
    """
    c = F.substring(_col(word), 1, 1)
    return (
        F.when(c.between("0", "9"), F.lit(NUMBER))
        .when(c.between("A", "Z"), c)
        .when(c.between("a", "z"), F.upper(c))
        .otherwise(F.lit(SYMBOL))
    )


def ascii_digits(text: Column | str, max_len: int) -> Column:
    """True when ``text`` is 1 to ``max_len`` ASCII digits."""
    return _col(text).rlike(rf"\A[0-9]{{1,{max_len}}}\z")


def percent(part: Column | str, total: Column | str) -> Column:
    """``100 * part / total`` as a double; null when ``total`` is 0 or null."""
    p, t = _col(part), _col(total)
    return F.when(t > 0, F.lit(100.0) * p.cast("double") / t.cast("double"))


def has_click(click_url: Column | str = "click_url") -> Column:
    """A row is a click when its URL is present and not empty."""
    u = _col(click_url)
    return u.isNotNull() & (u != "")
