"""URLs that nearly the same people click.

Two URLs are compared by the users they share, so every pair of URLs of one user counts.
Popular URLs meet in most users, which makes these pairs many times as many as the
different ones. They are therefore counted where they are made:

* URLs get numbers, and each user's numbers are kept as one list.
* A list goes to every part that holds one of its URLs, and the part counts all pairs that
  start with these. So lists are moved, and pairs are not; a busy user's pairs are made by
  many tasks.
* A URL's best are among few pairs: its related URLs are dealt into groups, and whatever is
  less similar than the best of ``k`` groups can't be among the best ``k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.classify import has_click
from quarry.operators.ranking import global_rank, top_k_per_group
from quarry.plans.sql_parts import CLICK, LOG_CTE
from quarry.session import scratch_dir, stored

BUSY = 256


def _shared(clicks: DataFrame, parts: int) -> DataFrame:
    """Pairs of URLs that at least two users clicked, the smaller number first: ``a, b, n``."""
    lists = clicks.groupBy("user_id").agg(F.collect_list("url").alias("urls")).where(F.size("urls") > 1)
    held = F.array_distinct(F.transform("urls", lambda url: url % parts))
    dealt = lists.select(F.explode(held).alias("part"), "urls").repartition(parts, "part")
    firsts = dealt.select("part", "urls", F.explode("urls").alias("a")).where(F.col("a") % parts == F.col("part"))
    pairs = firsts.select("part", "a", F.explode("urls").alias("b")).where("a < b")
    return pairs.groupBy("part", "a", "b").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("a", "b", "n")


def related_urls(log: DataFrame, k: int = 10, busy: int = BUSY) -> DataFrame:
    """The ``k`` URLs with the most similar users, for every clicked URL.

    Similarity is the cosine of both sets of users; at least two users must be shared.
    The pairs of a user with many URLs are counted in up to ``busy`` parts. That number
    changes how pairs are found and not the result. Output: ``click_url, rank,
    related_url, n_users, similarity``.
    """
    folder = scratch_dir(log.sparkSession, "related_urls")
    rows = log.where(has_click() & F.col("user_id").isNotNull()).select("user_id", "click_url")
    # Numbers follow the order of the URLs, which decides between equals.
    names = stored(global_rank(rows.select("click_url").distinct(), ["click_url"], "url"), f"{folder}/names")
    number = F.col("url").cast("int").alias("url")
    clicks = stored(rows.join(names, "click_url").select("user_id", number).distinct(), f"{folder}/clicks")
    reach = stored(clicks.groupBy("url").agg(F.count(F.lit(1)).alias("n_users")), f"{folder}/reach")

    shared = stored(_shared(clicks, busy), f"{folder}/shared")
    both = shared.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"), "n")
    other = reach.select(F.col("url").alias("b"), F.col("n_users").alias("n_other"))
    both = both.select("pair.a", "pair.b", "n").join(other, "b").withColumn("about", F.col("n") * F.col("n") / F.col("n_other"))
    groups = both.groupBy("a", (F.col("b") % (4 * k)).alias("group")).agg(F.max("about").alias("about"))
    least = groups.groupBy("a").agg(F.get(F.sort_array(F.collect_list("about"), asc=False), F.lit(k - 1)).alias("least"))
    good = both.join(stored(least, f"{folder}/least"), "a").where("least is null or about >= least")

    # In the order of the cosine, but as an exact fraction, so that ties are ties.
    square = F.col("n").cast("decimal(9,0)") * F.col("n").cast("decimal(9,0)")
    near = good.withColumn("near", square / F.col("n_other").cast("decimal(18,0)"))
    best = top_k_per_group(near, ["a"], k, [F.desc("near"), F.asc("b")])
    best = best.join(reach.select(F.col("url").alias("a"), "n_users"), "a")
    best = best.join(names.select(F.col("url").alias("a"), "click_url"), "a")
    best = best.join(names.select(F.col("url").alias("b"), F.col("click_url").alias("related_url")), "b")
    similarity = F.col("n") / F.sqrt(F.col("n_users").cast("double") * F.col("n_other"))
    return best.select("click_url", "rank", "related_url", F.col("n").alias("n_users"), similarity.alias("similarity"))


# ----------------------------------------------------------------------------
# The same analysis stated in plain SQL over the stored table.

RELATED_URLS_SQL = f"""
WITH {LOG_CTE},
c AS (SELECT DISTINCT user_id, click_url FROM log WHERE user_id IS NOT NULL AND {CLICK}),
n AS (SELECT click_url, count(*) AS n FROM c GROUP BY 1),
p AS (SELECT a.click_url, b.click_url AS related_url, count(*) AS n_users
      FROM c a JOIN c b ON a.user_id = b.user_id AND a.click_url <> b.click_url GROUP BY 1, 2 HAVING count(*) > 1),
r AS (SELECT p.*, a.n AS n_a, b.n AS n_b,
        row_number() OVER (PARTITION BY p.click_url ORDER BY n_users * n_users / b.n::DOUBLE DESC, p.related_url) AS rank
      FROM p JOIN n a ON a.click_url = p.click_url JOIN n b ON b.click_url = p.related_url)
SELECT click_url, CAST(rank AS INTEGER) AS rank, related_url, n_users, n_users / sqrt(n_a * n_b) AS similarity
FROM r WHERE rank <= 10
"""
