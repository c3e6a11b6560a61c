"""Secrets in texts: fixed patterns, and random strings told apart by character models.

Three patterns find assignments of passwords and tokens, access keys and long
hexadecimal strings. Beyond them, every long run of key characters is scored
by two first-order Markov models over characters, one of random strings and
one of ordinary identifiers. The log-likelihood ratio of the two says how
much more the run looks like a key than like a name; above ``THRESHOLD`` it is
reported as ``random``, unless it overlaps a span already found.

Both models are trained by Spark from labelled samples. Scanning is built-in
column functions on one row: no shuffle and no Python. A null text is empty.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.expressions import let, words

# Kind, pattern, the group whose length counts, and its least length.
PATTERNS = [
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{32,}+", 0, 32),
]
RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
THRESHOLD = 12.0
SAMPLE_DOCUMENTS = 5_000
_CODES = 128
_SMOOTHING = 20


def _positions(text: Column, pattern: str, matches: Column) -> Column:
    """The start of every match, from the lengths of the matches and of the text between them."""
    steps = F.zip_with(
        F.split(text, pattern, -1),
        matches,
        lambda between, match: F.struct(F.length(between).alias("skip"), F.length(match).alias("size")),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    return F.aggregate(
        steps,
        start,
        lambda acc, x: F.struct(
            (acc["at"] + x["skip"] + F.coalesce(x["size"], F.lit(0))).alias("at"),
            F.concat(acc["starts"], F.array(acc["at"] + x["skip"])).alias("starts"),
        ),
        lambda acc: acc["starts"],
    )


def _found(text: Column, pattern: str, order: int, kind: str, keep, group: int = 0) -> Column:
    """Spans of the matches whose ``group`` passes ``keep``."""

    def spans(matches: Column) -> Column:
        values = matches if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        placed = F.transform(
            _positions(text, pattern, matches),
            lambda start, i: F.struct(
                start.alias("start"),
                F.lit(order).alias("order"),
                F.lit(kind).alias("kind"),
                (start + F.length(F.get(matches, i))).alias("end"),
                F.get(values, i).alias("value"),
            ),
        )
        chosen = F.filter(placed, lambda s: s["end"].isNotNull() & keep(s["value"]))
        return F.when(F.size(matches) > 0, chosen).otherwise(F.filter(placed, lambda s: F.lit(False)))

    # Most texts have no match and take the first branch only.
    empty = F.array().cast("array<struct<start:int,order:int,kind:string,end:int,value:string>>")
    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.when(F.size(m) == 0, empty).otherwise(spans(m))
    )


def pattern_spans(text: Column) -> Column:
    """Spans of the fixed patterns, by start and then in the order of ``PATTERNS``."""
    found = [
        _found(text, pattern, order, kind, lambda value, least=least: F.length(value) >= least, group)
        for order, (kind, pattern, group, least) in enumerate(PATTERNS)
    ]
    return F.array_sort(F.concat(*found))


def labelled_samples(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``sample, random``: strings to train on, from about ``documents`` documents.

    Random strings are the values of the fixed patterns, and keys in the usual
    alphabets made from hashes of numbers. Ordinary ones are the shorter words
    of the same documents that consist of identifier characters.
    """
    spark = docs.sparkSession
    share = documents / max(1, docs.count())
    chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.lit(share * (1 << 20))).select("text")
    values = chosen.select(F.explode(F.transform(pattern_spans(F.col("text")), lambda s: s["value"])).alias("sample"))
    names = chosen.select(F.explode(words(F.col("text"))).alias("sample")).where(F.col("sample").rlike("^[A-Za-z0-9_/-]{4,19}$"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    keys = spark.range(2000).select(
        F.explode(
            F.array(digest, F.upper(F.substring(digest, 1, 40)), F.regexp_replace(F.base64(F.unhex(digest)), "=+$", ""))
        ).alias("sample")
    )
    return values.union(keys).withColumn("random", F.lit(True)).union(names.withColumn("random", F.lit(False)))


def train_ratio(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, random against ordinary.

    Counts of pairs per label are summed by Spark; the result has one entry
    for each of 128 x 128 pairs. A pair's probability is smoothed towards the
    plain frequency of its second character, which itself is add-one smoothed.
    """
    codes = F.transform(F.split("sample", ""), lambda c: F.ascii(c))
    pairs = samples.where("sample is not null").select("random", codes.alias("codes")).select(
        "random",
        F.explode(
            F.transform("codes", lambda c, i: F.struct(F.coalesce(F.get("codes", i - 1), F.lit(0)).alias("a"), c.alias("b")))
        ).alias("pair"),
    )
    counts = {True: Counter(), False: Counter()}
    for r in pairs.where(f"pair.a < {_CODES} and pair.b < {_CODES}").groupBy("random", "pair").count().collect():
        counts[r.random][r.pair.a, r.pair.b] = r["count"]
    before, after = {}, {}
    for label, found in counts.items():
        before[label], after[label] = Counter(), Counter()
        for (a, b), n in found.items():
            before[label][a] += n
            after[label][b] += n

    def log(label: bool, a: int, b: int) -> float:
        plain = (after[label][b] + 1) / (after[label].total() + _CODES)
        return math.log((counts[label][a, b] + _SMOOTHING * plain) / (before[label][a] + _SMOOTHING))

    return [round(log(True, a, b) - log(False, a, b), 3) for a in range(_CODES) for b in range(_CODES)]


def randomness(value: Column, ratio: list[float]) -> Column:
    """How much likelier (natural log) ``value`` is as a random string than as an identifier."""
    table = F.split(F.lit(",".join(map(str, ratio))), ",").cast("array<double>")

    def total(codes: Column) -> Column:
        each = F.transform(codes, lambda c, i: F.get(table, F.coalesce(F.get(codes, i - 1), F.lit(0)) * _CODES + c))
        return F.aggregate(each, F.lit(0.0), lambda acc, x: acc + x)

    return let(F.transform(F.split(value, ""), lambda c: F.ascii(c)), total)


def find_secrets(docs: DataFrame, ratio: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, secrets, added``: pattern spans and, apart from them, random strings.

    Each span has ``start``, ``end`` (exclusive, in code points), ``kind`` and
    ``value``. ``ratio`` comes from :func:`train_ratio`.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    runs = _found(text, RUN, len(PATTERNS), "random", lambda value: randomness(value, ratio) > threshold)
    both = docs.select("doc_id", pattern_spans(text).alias("secrets"), runs.alias("runs"))
    apart = F.filter(
        "runs", lambda r: ~F.exists("secrets", lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"]))
    )
    return both.select("doc_id", "secrets", apart.alias("added"))
