"""Driver networks: finishing-order PageRank, teammate components, degrees of separation.

PageRank is computed without forming the "finished behind" edges. In one
race, the weight a driver sends to those ahead of it is spread one unit per
entry ahead, so the score a driver receives from a race is a suffix sum, over
the entries that finished behind it, of score / out-weight. Suffix sums are
range windows over finishing order within one race, so each iteration is
linear in the number of entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.operators.graph import bipartite_hops, connected_components, star_edges
from pitlane.plans.ingest import Tables

DAMPING = 0.85
# Iterations stop when no score moves by more than this fraction of itself.
RELATIVE_TOLERANCE = 1e-5


def finishing_entries(results: DataFrame) -> DataFrame:
    """Entries once per result id with race, driver and finishing order known."""
    return (
        results.dropDuplicates(["result_id"])
        .where(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull())
        .select("race_id", "driver_id", "position_order")
    )


def driver_pagerank(results: DataFrame, damping: float = DAMPING) -> DataFrame:
    """PageRank of drivers over who finished ahead of whom in shared races.

    Each pair of entries of a race with different finishing orders sends one
    unit of weight from the driver behind to the driver ahead. Drivers with no
    out-weight (never behind anyone) spread their score evenly. Scores sum to 1.

    The entries are clustered by race once and checkpointed. In each iteration
    the drivers' score shares are attached to the entries, and a range window
    over finishing order within the race sums, for every entry, the shares of
    the entries behind it; no shuffle by race is needed after the first.
    """
    entries = (
        finishing_entries(results)
        .where(F.col("position_order").isNotNull())
        .repartition("race_id")
        .checkpoint()
    )
    by_order = Window.partitionBy("race_id").orderBy("position_order")
    # Entries strictly ahead of each entry: orders smaller than its own.
    ahead = F.count(F.lit(1)).over(by_order.rangeBetween(Window.unboundedPreceding, -1))
    out_weight = (
        entries.select("driver_id", ahead.alias("ahead"))
        .groupBy("driver_id")
        .agg(F.sum("ahead").cast("double").alias("out"))
    )
    nodes = finishing_entries(results).select("driver_id").distinct().join(
        out_weight, "driver_id", "left"
    ).select("driver_id", F.coalesce("out", F.lit(0.0)).alias("out")).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("driver_id", F.lit(0.0).alias("score"))
    scores = nodes.select("driver_id", "out", F.lit(1.0 / n).alias("score")).checkpoint()
    # Shares of the entries strictly behind: larger finishing orders.
    behind = Window.partitionBy("race_id").orderBy(F.desc("position_order")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    # Damping shrinks every change, so this ends.
    while True:
        share = scores.where(F.col("out") > 0).select(
            "driver_id", (F.col("score") / F.col("out")).alias("x")
        )
        dangling = scores.where(F.col("out") == 0).agg(
            F.coalesce(F.sum("score"), F.lit(0.0)).alias("d")
        )
        received = (
            entries.join(share, "driver_id", "left")
            .select("driver_id", F.coalesce(F.sum("x").over(behind), F.lit(0.0)).alias("s"))
            .groupBy("driver_id")
            .agg(F.sum("s").alias("received"))
        )
        updated = (
            scores.select("driver_id", "out", F.col("score").alias("old"))
            .join(received, "driver_id", "left")
            .crossJoin(dangling)
            .select(
                "driver_id", "out", "old",
                ((1 - damping) / n
                 + damping * (F.coalesce("received", F.lit(0.0)) + F.col("d") / n)).alias("score"),
            )
            .checkpoint()
        )
        moved = updated.agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score"))).first()[0]
        scores = updated.select("driver_id", "out", "score")
        if moved is None or moved < RELATIVE_TOLERANCE:
            break
    return scores.select("driver_id", "score")


def teammate_components(results: DataFrame) -> DataFrame:
    """Connected components of the teammate graph, named by their smallest driver id.

    Drivers are linked when they have entries in the same race for the same
    team; each (race, team) group becomes a star around its smallest driver.
    """
    entries = results.where(
        F.col("race_id").isNotNull() & F.col("driver_id").isNotNull()
        & F.col("constructor_id").isNotNull()
    ).select("race_id", "constructor_id", "driver_id").distinct()
    cars = entries.select(
        "driver_id", F.struct("race_id", "constructor_id").alias("car")
    )
    edges = star_edges(cars, "driver_id", "car")
    vertices = entries.select(F.col("driver_id").alias("id")).distinct()
    return connected_components(vertices, edges).select(
        F.col("id").alias("driver_id"), "component"
    )


def hops_from_driver(results: DataFrame, source_driver) -> DataFrame:
    """Fewest shared races linking every reachable driver to ``source_driver``."""
    memberships = results.where(
        F.col("race_id").isNotNull() & F.col("driver_id").isNotNull()
    ).select("driver_id", "race_id")
    return bipartite_hops(memberships, "driver_id", "race_id", source_driver).select(
        "driver_id", F.col("hops").cast("int").alias("hops")
    )


def driver_pagerank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of drivers by finishing order."""
    return driver_pagerank(Tables.from_parquet(spark, source_dir).processed("results"))


def teammate_components_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teammate graph components."""
    return teammate_components(Tables.from_parquet(spark, source_dir).processed("results"))


def hops_from_driver_job(spark: SparkSession, source_dir: str, source_driver: int = 1) -> DataFrame:
    """Degrees of separation from a driver, by default driver 1."""
    results = Tables.from_parquet(spark, source_dir).processed("results")
    return hops_from_driver(results, source_driver)
