"""Championship standings, winners and career statistics.

Most jobs start from *entries*: results rows counted once per result id
(rows sharing an id are copies) whose race is listed, with the race's season,
round, circuit and date text attached. The dedupe shuffles on the result id,
which is spread evenly whatever the skew of drivers or teams; the join to the
race calendar is left to adaptive execution. Totals are grouped aggregations
with partial aggregation before the shuffle; ranks are windows over one
season's totals, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.plans.ingest import Tables
from pitlane.plans.sql_snippets import ENTRIES, FULL_NAME


def race_calendar(raw_races: DataFrame) -> DataFrame:
    """Races with the columns analytics need, the date kept as its raw text.

    Columns race_id, race_year, round, circuit_id, race_name, race_date_text.
    """
    return raw_races.select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        "round",
        F.col("circuitId").alias("circuit_id"),
        F.col("name").alias("race_name"),
        F.col("date").alias("race_date_text"),
    )


def entries(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Results once per result id, joined to their listed race."""
    return results.dropDuplicates(["result_id"]).join(calendar, "race_id", "inner")


def _wins(col: str = "position") -> F.Column:
    return F.count(F.when(F.col(col) == 1, True))


def _season_rank(order_cols: list) -> F.Column:
    return F.rank().over(Window.partitionBy("race_year").orderBy(*order_cols))


def driver_standings(entries_df: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per season and driver: total points, wins, rank and name.

    Rank is 1 plus the number of drivers of the season with more points, or
    equal points and more wins; full ties share a rank.
    """
    totals = (
        entries_df.where(F.col("driver_id").isNotNull())
        .groupBy("race_year", "driver_id")
        .agg(F.sum(F.col("points").cast("double")).alias("total_points"), _wins().alias("wins"))
    )
    names = drivers.select("driver_id", F.col("name").alias("driver_name"))
    return totals.join(names, "driver_id", "left").select(
        "race_year", "driver_id", "driver_name", "total_points", "wins",
        _season_rank([F.desc("total_points"), F.desc("wins")]).alias("rank"),
    )


def constructor_standings(entries_df: DataFrame, constructors: DataFrame) -> DataFrame:
    """Per season and team: total points, wins, rank and team name."""
    totals = (
        entries_df.where(F.col("constructor_id").isNotNull())
        .groupBy("race_year", "constructor_id")
        .agg(F.sum(F.col("points").cast("double")).alias("total_points"), _wins().alias("wins"))
    )
    teams = constructors.select("constructor_id", F.col("name").alias("team"))
    return totals.join(teams, "constructor_id", "left").select(
        "race_year", "constructor_id", "team", "total_points", "wins",
        _season_rank([F.desc("total_points"), F.desc("wins")]).alias("rank"),
    )


def season_champions(standings: DataFrame) -> DataFrame:
    """Every rank-1 driver of every season; ties on points and wins all kept."""
    return standings.where(F.col("rank") == 1).select(
        "race_year", "driver_id", "driver_name", "total_points", "wins"
    )


def standings_after_round(entries_df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Drivers' standings after each round of each season.

    For each season and round value r of its races, one row per driver with an
    entry at round r or below: cumulative points and wins, and the rank among
    those drivers. Per-round totals are aggregated first, then each driver's
    running totals come from a window over its own rounds of one season.
    """
    scored = entries_df.where(F.col("driver_id").isNotNull() & F.col("round").isNotNull())
    per_round = scored.groupBy("race_year", "round", "driver_id").agg(
        F.sum(F.col("points").cast("double")).alias("round_points"), _wins().alias("round_wins")
    )
    first_round = per_round.groupBy("race_year", "driver_id").agg(
        F.min("round").alias("first_round")
    )
    rounds = (
        calendar.where(F.col("race_year").isNotNull() & F.col("round").isNotNull())
        .select("race_year", "round")
        .distinct()
    )
    grid = rounds.join(first_round, "race_year").where(F.col("round") >= F.col("first_round"))
    running = Window.partitionBy("race_year", "driver_id").orderBy("round").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = (
        grid.join(per_round, ["race_year", "round", "driver_id"], "left")
        .select(
            "race_year", "round", "driver_id",
            F.sum(F.coalesce("round_points", F.lit(0.0))).over(running).alias("points"),
            F.sum(F.coalesce("round_wins", F.lit(0))).over(running).alias("wins"),
        )
    )
    rank = F.rank().over(
        Window.partitionBy("race_year", "round").orderBy(F.desc("points"), F.desc("wins"))
    )
    return cumulative.select(
        "race_year", "round", "driver_id", "points", F.col("wins").cast("long").alias("wins"),
        rank.alias("rank"),
    )


def race_winners(entries_df: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Each position-1 entry of a listed race, with driver and team names."""
    winners = entries_df.where(F.col("position") == 1).select(
        "race_id", "race_year", "race_name", "driver_id", "constructor_id", "milliseconds"
    )
    names = drivers.select("driver_id", F.col("name").alias("driver_name"))
    teams = constructors.select("constructor_id", F.col("name").alias("team"))
    return (
        winners.join(names, "driver_id", "left")
        .join(teams, "constructor_id", "left")
        .select(
            "race_id", "race_year", "race_name", "driver_id", "driver_name",
            "constructor_id", "team", "milliseconds",
        )
    )


def driver_career_summary(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Career totals per driver; entries of unlisted races count too.

    first_year and last_year come only from listed races.
    """
    once = results.dropDuplicates(["result_id"]).where(F.col("driver_id").isNotNull())
    years = calendar.select("race_id", "race_year")
    return (
        once.join(years, "race_id", "left")
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_distinct("race_id").alias("races"),
            _wins().alias("wins"),
            F.count(F.when(F.col("position").between(1, 3), True)).alias("podiums"),
            F.count(F.when(F.col("grid") == 1, True)).alias("poles"),
            F.sum(F.col("points").cast("double")).alias("points"),
            F.min("race_year").alias("first_year"),
            F.max("race_year").alias("last_year"),
        )
    )


def constructor_points_share(entries_df: DataFrame) -> DataFrame:
    """Each team's share of all points of its season (NULL when the season has none)."""
    totals = entries_df.groupBy("race_year", "constructor_id").agg(
        F.sum(F.col("points").cast("double")).alias("points")
    )
    season = F.sum("points").over(Window.partitionBy("race_year"))
    return totals.select(
        "race_year", "constructor_id", "points", season.alias("season_points")
    ).withColumn(
        "share",
        F.when(F.col("season_points") != 0, F.col("points") / F.col("season_points")),
    )


def teammate_head_to_head(entries_df: DataFrame) -> DataFrame:
    """Per season, team and teammate pair: shared races and who finished ahead.

    Teammates are drivers with an entry in the same race for the same team;
    the pairs come from a self-join on (race, team), whose groups are one
    team's cars in one race.
    """
    cars = (
        entries_df.where(
            F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull()
        )
        # One shuffle on (race, team) serves the per-car aggregate and the self-join.
        .repartition("race_id", "constructor_id")
        .groupBy("race_year", "race_id", "constructor_id", "driver_id")
        .agg(F.min("position_order").alias("order"))
    )
    a = cars.select(
        "race_year", "race_id", "constructor_id",
        F.col("driver_id").alias("driver_a"), F.col("order").alias("order_a"),
    )
    b = cars.select(
        "race_id", "constructor_id",
        F.col("driver_id").alias("driver_b"), F.col("order").alias("order_b"),
    )
    pairs = a.join(b, ["race_id", "constructor_id"]).where(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("race_year", "constructor_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races"),
        F.count(F.when(F.col("order_a") < F.col("order_b"), True)).alias("a_ahead"),
        F.count(F.when(F.col("order_b") < F.col("order_a"), True)).alias("b_ahead"),
    )


def win_streaks(entries_df: DataFrame) -> DataFrame:
    """Each winning driver's longest run of consecutive wins.

    A driver's entries are ordered by race date text, then race id (then
    result id); any entry not won breaks the run. Runs are found as islands:
    within a run, the entry number minus the win number is constant.

    Entry and win numbers are computed without a window over a driver's whole
    career: entries are numbered within chunks (one per year of the date
    text, which keeps the order), and each chunk's offset is the running
    count of the driver's earlier chunks, a window over at most one row per
    year.
    """
    chunk = F.coalesce(F.substring("race_date_text", 1, 4), F.lit(""))
    scored = entries_df.where(F.col("driver_id").isNotNull()).select(
        "driver_id", chunk.alias("chunk"), "race_date_text", "race_id", "result_id",
        (F.coalesce(F.col("position"), F.lit(0)) == 1).cast("int").alias("won"),
    )
    in_chunk = Window.partitionBy("driver_id", "chunk").orderBy(
        F.asc_nulls_first("race_date_text"), "race_id", "result_id"
    )
    numbered = scored.select(
        "driver_id", "chunk", "won",
        F.row_number().over(in_chunk).alias("i_all"),
        F.sum("won").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("i_win"),
    )
    earlier = Window.partitionBy("driver_id").orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        scored.groupBy("driver_id", "chunk")
        .agg(F.count(F.lit(1)).alias("c_all"), F.sum("won").alias("c_win"))
        .select(
            "driver_id", "chunk",
            F.coalesce(F.sum("c_all").over(earlier), F.lit(0)).alias("off_all"),
            F.coalesce(F.sum("c_win").over(earlier), F.lit(0)).alias("off_win"),
        )
    )
    islands = (
        numbered.where(F.col("won") == 1)
        .join(offsets, ["driver_id", "chunk"])
        .select(
            "driver_id",
            ((F.col("off_all") + F.col("i_all")) - (F.col("off_win") + F.col("i_win")))
            .alias("island"),
        )
    )
    return (
        islands.groupBy("driver_id", "island")
        .agg(F.count(F.lit(1)).alias("streak"))
        .groupBy("driver_id")
        .agg(F.max("streak").cast("int").alias("longest_streak"))
    )


def _nationalities(drivers: DataFrame) -> DataFrame:
    """(driver_id, nationality) without outer white space and in lower case."""
    trimmed = F.regexp_replace("nationality", r"\A\s+|\s+\z", "")
    return drivers.select("driver_id", F.lower(trimmed).alias("nationality"))


def points_by_nationality(entries_df: DataFrame, drivers: DataFrame) -> DataFrame:
    """Points per season and driver nationality (trimmed and lower-cased)."""
    return (
        entries_df.join(_nationalities(drivers), "driver_id", "inner")
        .groupBy("race_year", "nationality")
        .agg(
            F.count_distinct("driver_id").alias("drivers"),
            F.sum(F.col("points").cast("double")).alias("points"),
        )
    )


def points_cube(entries_df: DataFrame, drivers: DataFrame) -> DataFrame:
    """Entries, drivers and points for every combination of season, team and nationality.

    Includes all subtotals and the grand total; by_season, by_team and by_nationality tell
    which columns a row is grouped by. Entries are first added up per driver, so what
    is repeated for the eight groupings grows with drivers and seasons, not with races.
    """
    axes = {"by_season": "race_year", "by_team": "constructor_id", "by_nationality": "nationality"}
    per_driver = (
        entries_df.join(_nationalities(drivers), "driver_id", "left")
        .groupBy(*axes.values(), "driver_id")
        .agg(F.count(F.lit(1)).alias("entries"), F.sum(F.col("points").cast("double")).alias("points"))
    )
    totals = per_driver.cube(*axes.values()).agg(
        *((F.grouping(column) == 0).alias(name) for name, column in axes.items()),
        F.sum("entries").alias("entries"),
        F.count_distinct("driver_id").alias("drivers"),
        F.sum("points").alias("points"),
    )
    return totals.select(*axes, *axes.values(), "entries", "drivers", "points")


def youngest_winners(entries_df: DataFrame, drivers: DataFrame, k: int = 10) -> DataFrame:
    """The k youngest race winners by age in days, plus any ties with the k-th.

    The k-th smallest age comes from a distributed top-k (each task keeps its
    k smallest), then every win at or below it is kept.
    """
    dob = drivers.where(F.col("dob").isNotNull()).select("driver_id", "dob")
    wins = (
        entries_df.where(F.col("position") == 1)
        .withColumn("race_date", F.try_to_date("race_date_text", "yyyy-MM-dd"))
        .where(F.col("race_date").isNotNull())
        .join(dob, "driver_id", "inner")
        .select("race_id", "driver_id", F.datediff("race_date", "dob").alias("age_days"))
    )
    cutoff = wins.orderBy("age_days").limit(k).agg(F.max("age_days").alias("cutoff"))
    return (
        wins.crossJoin(F.broadcast(cutoff))
        .where(F.col("age_days") <= F.col("cutoff"))
        .select("race_id", "driver_id", "age_days")
    )


def _job_inputs(spark: SparkSession, source_dir: str, where: str = "true"):
    """Tables, calendar and entries. Rows outside ``where`` are never read or shuffled."""
    t = Tables.from_parquet(spark, source_dir)
    calendar = race_calendar(t.raw("races"))
    return t, calendar, entries(t.processed("results").where(where), calendar)


def driver_standings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers' season standings."""
    t, _, e = _job_inputs(spark, source_dir)
    return driver_standings(e, t.processed("drivers"))


def constructor_standings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teams' season standings."""
    t, _, e = _job_inputs(spark, source_dir)
    return constructor_standings(e, t.processed("constructors"))


def season_champions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers' champions of every season."""
    return season_champions(driver_standings_job(spark, source_dir))


def standings_after_round_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers' standings after every round."""
    _, calendar, e = _job_inputs(spark, source_dir)
    return standings_after_round(e, calendar)


def race_winners_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The winner of every listed race."""
    t, _, e = _job_inputs(spark, source_dir, "position = 1")
    return race_winners(e, t.processed("drivers"), t.processed("constructors"))


def driver_career_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Career totals per driver."""
    t, calendar, _ = _job_inputs(spark, source_dir)
    return driver_career_summary(t.processed("results"), calendar)


def constructor_points_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teams' shares of each season's points."""
    _, _, e = _job_inputs(spark, source_dir)
    return constructor_points_share(e)


def teammate_head_to_head_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teammate head-to-head records per season and team."""
    _, _, e = _job_inputs(spark, source_dir)
    return teammate_head_to_head(e)


def win_streaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest winning streak of every winner."""
    _, _, e = _job_inputs(spark, source_dir)
    return win_streaks(e)


def points_by_nationality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points per season and nationality."""
    t, _, e = _job_inputs(spark, source_dir)
    return points_by_nationality(e, t.processed("drivers"))


def points_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points by season, team and nationality with every subtotal."""
    t, _, e = _job_inputs(spark, source_dir)
    return points_cube(e, t.processed("drivers"))


def youngest_winners_job(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The youngest race winners, top k with ties."""
    t, _, e = _job_inputs(spark, source_dir, "position = 1")
    return youngest_winners(e, t.processed("drivers"), k)


_E = f"(SELECT e.*, races.year AS race_year, races.round, races.name AS race_name, " \
     f"races.date AS race_date_text, races.circuitId AS circuit_id " \
     f"FROM {ENTRIES} e JOIN races ON e.raceId = races.raceId)"

# Reference query for driver_standings.
DRIVER_STANDINGS_SQL = f"""
WITH t AS (
  SELECT race_year, driverId AS driver_id, sum(points::DOUBLE) AS total_points,
         count(*) FILTER (WHERE position = 1) AS wins
  FROM {_E} WHERE driverId IS NOT NULL GROUP BY 1, 2)
SELECT t.race_year, t.driver_id, {FULL_NAME} AS driver_name, t.total_points, t.wins,
       CAST(rank() OVER (PARTITION BY t.race_year ORDER BY t.total_points DESC, t.wins DESC)
            AS INTEGER) AS rank
FROM t LEFT JOIN drivers ON t.driver_id = drivers.driverId
"""

# Reference query for constructor_standings.
CONSTRUCTOR_STANDINGS_SQL = f"""
WITH t AS (
  SELECT race_year, constructorId AS constructor_id, sum(points::DOUBLE) AS total_points,
         count(*) FILTER (WHERE position = 1) AS wins
  FROM {_E} WHERE constructorId IS NOT NULL GROUP BY 1, 2)
SELECT t.race_year, t.constructor_id, c.name AS team, t.total_points, t.wins,
       CAST(rank() OVER (PARTITION BY t.race_year ORDER BY t.total_points DESC, t.wins DESC)
            AS INTEGER) AS rank
FROM t LEFT JOIN constructors c ON t.constructor_id = c.constructorId
"""

# Reference query for season_champions.
SEASON_CHAMPIONS_SQL = (
    "SELECT race_year, driver_id, driver_name, total_points, wins FROM ("
    + DRIVER_STANDINGS_SQL + ") WHERE rank = 1"
)

# Reference query for standings_after_round: totals over all rounds up to r.
STANDINGS_AFTER_ROUND_SQL = f"""
WITH e AS (SELECT * FROM {_E} WHERE driverId IS NOT NULL AND round IS NOT NULL),
rounds AS (SELECT DISTINCT year AS race_year, round FROM races
           WHERE year IS NOT NULL AND round IS NOT NULL),
t AS (
  SELECT r.race_year, r.round, e.driverId AS driver_id, sum(e.points::DOUBLE) AS points,
         count(*) FILTER (WHERE e.position = 1) AS wins
  FROM rounds r JOIN e ON e.race_year = r.race_year AND e.round <= r.round
  GROUP BY 1, 2, 3)
SELECT race_year, round, driver_id, points, wins,
       CAST(rank() OVER (PARTITION BY race_year, round ORDER BY points DESC, wins DESC)
            AS INTEGER) AS rank
FROM t
"""

# Reference query for race_winners.
RACE_WINNERS_SQL = f"""
SELECT e.raceId AS race_id, e.race_year, e.race_name, e.driverId AS driver_id,
       {FULL_NAME} AS driver_name, e.constructorId AS constructor_id, c.name AS team,
       e.milliseconds
FROM {_E} e
LEFT JOIN drivers ON e.driverId = drivers.driverId
LEFT JOIN constructors c ON e.constructorId = c.constructorId
WHERE e.position = 1
"""

# Reference query for driver_career_summary.
DRIVER_CAREER_SUMMARY_SQL = f"""
SELECT e.driverId AS driver_id, count(*) AS entries, count(DISTINCT e.raceId) AS races,
       count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       count(*) FILTER (WHERE grid = 1) AS poles, sum(points::DOUBLE) AS points,
       min(races.year) AS first_year, max(races.year) AS last_year
FROM {ENTRIES} e LEFT JOIN races ON e.raceId = races.raceId
WHERE e.driverId IS NOT NULL GROUP BY 1
"""

# Reference query for constructor_points_share.
CONSTRUCTOR_POINTS_SHARE_SQL = f"""
WITH t AS (SELECT race_year, constructorId AS constructor_id, sum(points::DOUBLE) AS points
           FROM {_E} GROUP BY 1, 2)
SELECT race_year, constructor_id, points,
       sum(points) OVER (PARTITION BY race_year) AS season_points,
       CASE WHEN sum(points) OVER (PARTITION BY race_year) <> 0
            THEN points / sum(points) OVER (PARTITION BY race_year) END AS share
FROM t
"""

# Reference query for teammate_head_to_head.
TEAMMATE_HEAD_TO_HEAD_SQL = f"""
WITH cars AS (
  SELECT race_year, raceId, constructorId, driverId, min(positionOrder) AS o
  FROM {_E} WHERE driverId IS NOT NULL AND constructorId IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT a.race_year, a.constructorId AS constructor_id, a.driverId AS driver_a,
       b.driverId AS driver_b, count(*) AS races,
       count(*) FILTER (WHERE a.o < b.o) AS a_ahead, count(*) FILTER (WHERE b.o < a.o) AS b_ahead
FROM cars a JOIN cars b ON a.raceId = b.raceId AND a.constructorId = b.constructorId
     AND a.driverId < b.driverId
GROUP BY 1, 2, 3, 4
"""

# Reference query for win_streaks.
WIN_STREAKS_SQL = f"""
WITH n AS (
  SELECT driverId, coalesce(position, 0) = 1 AS won,
         row_number() OVER (PARTITION BY driverId
                            ORDER BY race_date_text NULLS FIRST, raceId, resultId) AS n
  FROM {_E} WHERE driverId IS NOT NULL),
w AS (SELECT driverId, n - row_number() OVER (PARTITION BY driverId ORDER BY n) AS island
      FROM n WHERE won)
SELECT driverId AS driver_id, CAST(max(c) AS INTEGER) AS longest_streak
FROM (SELECT driverId, island, count(*) AS c FROM w GROUP BY 1, 2) GROUP BY 1
"""

# Reference query for points_by_nationality.
POINTS_BY_NATIONALITY_SQL = f"""
SELECT e.race_year, lower(trim(d.nationality)) AS nationality,
       count(DISTINCT e.driverId) AS drivers, sum(e.points::DOUBLE) AS points
FROM {_E} e JOIN drivers d ON e.driverId = d.driverId
GROUP BY 1, 2
"""

# Reference query for youngest_winners with k = 10.
YOUNGEST_WINNERS_SQL = f"""
WITH w AS (
  SELECT e.raceId AS race_id, e.driverId AS driver_id,
         CAST(date_diff('day', d.dob, CAST(try_strptime(e.race_date_text, '%Y-%m-%d') AS DATE))
              AS INTEGER) AS age_days
  FROM {_E} e JOIN drivers d ON e.driverId = d.driverId
  WHERE e.position = 1 AND d.dob IS NOT NULL
    AND regexp_full_match(e.race_date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_strptime(e.race_date_text, '%Y-%m-%d') IS NOT NULL)
SELECT race_id, driver_id, age_days FROM (
  SELECT *, rank() OVER (ORDER BY age_days) AS r FROM w) WHERE r <= 10
"""

# Reference query for points_cube: one query for each grouping.
POINTS_CUBE_SQL = "\nUNION ALL\n".join(
    f"""
SELECT {season} AS by_season, {team} AS by_team, {nationality} AS by_nationality,
       {"race_year" if season else "NULL"} AS race_year,
       {"constructorId" if team else "NULL"} AS constructor_id,
       {"nationality" if nationality else "NULL"} AS nationality,
       count(*) AS entries, count(DISTINCT driverId) AS drivers, sum(points::DOUBLE) AS points
FROM (SELECT e.*, lower(trim(d.nationality)) AS nationality
      FROM {_E} e LEFT JOIN drivers d ON e.driverId = d.driverId)
GROUP BY {", ".join([*["race_year"] * season, *["constructorId"] * team, *["nationality"] * nationality]) or "()"}
"""
    for season in (False, True) for team in (False, True) for nationality in (False, True)
)
