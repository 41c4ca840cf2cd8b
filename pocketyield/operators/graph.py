"""The token graph: tokens are nodes, every pool is an edge between its two tokens.

Both operators are iterative joins over the edge table, one Spark job per
step, with each step's result checkpointed to the session's checkpoint folder
so lineage stays short and a lost executor recomputes only the last step. The
number of steps is bounded by the graph's diameter; the graph is a dimension
(pools and tokens) and does not grow with the swap feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pocketyield.operators import dimensions


def token_nodes(pool_created: DataFrame, erc20_tokens: DataFrame) -> DataFrame:
    """Every canonical token address named by the token table or by a pool."""
    pools = dimensions.normalize_pools(pool_created)
    tokens = dimensions.normalize_tokens(erc20_tokens).select("token")
    named = pools.select(F.explode(F.array("token0", "token1")).alias("token"))
    return tokens.unionByName(named).where(F.col("token").isNotNull()).distinct()


def token_edges(pool_created: DataFrame) -> DataFrame:
    """Directed edges ``src -> dst`` in both directions for every pool."""
    pools = dimensions.normalize_pools(pool_created)
    both = pools.select(
        F.explode(
            F.array(
                F.struct(F.col("token0").alias("src"), F.col("token1").alias("dst")),
                F.struct(F.col("token1").alias("src"), F.col("token0").alias("dst")),
            )
        ).alias("e")
    )
    return both.select("e.src", "e.dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()


def price_reachable_tokens(
    pool_created: DataFrame, erc20_tokens: DataFrame, token_prices_daily: DataFrame
) -> DataFrame:
    """For every token: whether it has prices and the fewest pool hops to a priced token (null if none)."""
    nodes = token_nodes(pool_created, erc20_tokens).checkpoint()
    edges = token_edges(pool_created).checkpoint()
    priced = dimensions.daily_prices(token_prices_daily).select("token").distinct()
    frontier = nodes.join(priced, "token", "left_semi").withColumn("hops", F.lit(0)).checkpoint()
    reached = frontier
    hop = 0
    while True:
        hop += 1
        step = (
            frontier.join(edges, frontier.token == edges.src)
            .select(F.col("dst").alias("token"))
            .distinct()
            .join(reached, "token", "left_anti")
            .withColumn("hops", F.lit(hop))
            .checkpoint()
        )
        if step.isEmpty():
            break
        reached = reached.unionByName(step).checkpoint()
        frontier = step
    marked = nodes.join(priced.withColumn("priced", F.lit(True)), "token", "left")
    return marked.join(reached, "token", "left").select(
        "token", F.coalesce("priced", F.lit(False)).alias("priced"), F.col("hops").cast("int").alias("hops")
    )


def token_pair_components(pool_created: DataFrame, erc20_tokens: DataFrame) -> DataFrame:
    """Connected components of the token graph, labelled by their least address, with sizes.

    Minimum-label propagation: each step a token takes the least label among
    itself and its neighbours, until no label changes.
    """
    nodes = token_nodes(pool_created, erc20_tokens).checkpoint()
    edges = token_edges(pool_created).checkpoint()
    labels = nodes.withColumn("component", F.col("token")).checkpoint()
    while True:
        offered = (
            edges.join(labels, edges.src == labels.token)
            .groupBy(F.col("dst").alias("token"))
            .agg(F.min("component").alias("_offer"))
        )
        updated = (
            labels.join(offered, "token", "left")
            .select("token", F.least("component", F.coalesce("_offer", "component")).alias("component"))
            .checkpoint()
        )
        changed = updated.join(labels.withColumnRenamed("component", "_old"), "token").where(
            F.col("component") != F.col("_old")
        )
        labels = updated
        if changed.isEmpty():
            break
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("tokens"))
    pools = dimensions.normalize_pools(pool_created).where(F.col("token0").isNotNull())
    pool_counts = (
        pools.join(labels, pools.token0 == labels.token)
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("pools"))
    )
    return (
        labels.join(sizes, "component")
        .join(pool_counts, "component", "left")
        .select("token", "component", "tokens", F.coalesce("pools", F.lit(0)).cast("bigint").alias("pools"))
    )
