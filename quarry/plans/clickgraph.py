"""The query-URL click graph: components and random-walk importance.

Nodes are distinct normalised queries and distinct clicked URLs; an edge
joins a query and a URL that share a click row, weighted by the number of
such rows. Edges are built by aggregates, so a
very popular URL is pre-aggregated to one row per query before any of the
iterative joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import normalised_query
from quarry.operators.graph import bipartite_components, bipartite_pagerank
from quarry.operators.relational import count_by
from quarry.plans.volume import clicks, query_url_clicks

QUERY = "query"
URL = "url"


def click_graph_components(log: DataFrame) -> DataFrame:
    """Every node with its component, named by the smallest URL in it."""
    edges = query_url_clicks(log).select("query", "click_url")
    queries, urls = bipartite_components(edges, "query", "click_url")
    return queries.select(F.lit(QUERY).alias("kind"), F.col("query").alias("label"), F.col("comp").alias("component")).unionByName(
        urls.select(F.lit(URL).alias("kind"), F.col("click_url").alias("label"), F.col("comp").alias("component"))
    )


def click_graph_rank(log: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """Every node with its click-weighted random-walk score (scores sum to 1)."""
    pairs = clicks(log).select(normalised_query("query").alias("query"), "click_url").where("query is not null")
    edges = count_by(pairs, "query", "click_url", name="n_clicks")
    queries, urls = bipartite_pagerank(edges, "query", "click_url", "n_clicks", damping, tolerance)
    return queries.select(F.lit(QUERY).alias("kind"), F.col("query").alias("label"), "score").unionByName(
        urls.select(F.lit(URL).alias("kind"), F.col("click_url").alias("label"), "score")
    )
