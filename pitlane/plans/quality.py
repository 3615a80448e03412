"""Data-quality checks: quarantine, clean tables, dangling keys, repeats, text checks.

Checks reduce big tables before joining them: a foreign key column is first
aggregated to its distinct values with row counts (partial aggregation in
each task), and only those values are looked up in the target table. Result
reasons are computed once per distinct (id, keys) combination rather than
once per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.functions.expressions import (
    LAP_TIME_REGEX,
    lap_time_ms,
    name_key,
    race_timestamp,
)
from pitlane.plans.ingest import DATASETS, Tables
from pitlane.session import new_work_dir
from pitlane.sources.readers import read_parquet
from pitlane.sources.sinks import write_parquet

RESULT_COLUMNS = tuple(
    c for c in DATASETS["results"].order if c not in ("data_source", "ingestion_date")
)

# Each foreign key: (table, column, target table, target id column), in raw names.
REFERENCES = (
    ("results", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("races", "circuitId", "circuits", "circuitId"),
)

# The key of each raw table, for conflicting-row counts.
TABLE_KEYS = {
    "circuits": ("circuitId",),
    "constructors": ("constructorId",),
    "drivers": ("driverId",),
    "races": ("raceId",),
    "results": ("resultId",),
    "qualifying": ("qualifyId",),
    "pit_stops": ("raceId", "driverId", "stop"),
    "lap_times": ("raceId", "driverId", "lap"),
}


def _ids(df: DataFrame, column: str, flag: str) -> DataFrame:
    return df.select(F.col(column).alias("_id")).distinct().withColumn(flag, F.lit(True))


def validate_results(
    results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame
) -> DataFrame:
    """One row per failing result id and reason.

    Reasons: null_race, unknown_race, unknown_driver (NULL or unlisted),
    unknown_constructor (NULL or unlisted) and repeated (the id is on more than
    one row).
    """
    # Clustering on the id serves both the per-combination count and the
    # per-id window with one shuffle.
    combos = (
        results.select("result_id", "race_id", "driver_id", "constructor_id")
        .repartition("result_id")
        .groupBy("result_id", "race_id", "driver_id", "constructor_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    combos = combos.withColumn("id_rows", F.sum("n").over(Window.partitionBy("result_id")))
    checked = (
        combos.join(_ids(races, "race_id", "race_ok"), F.col("race_id") == F.col("_id"), "left")
        .drop("_id")
        .join(_ids(drivers, "driver_id", "driver_ok"), F.col("driver_id") == F.col("_id"), "left")
        .drop("_id")
        .join(
            _ids(constructors, "constructor_id", "constructor_ok"),
            F.col("constructor_id") == F.col("_id"), "left",
        )
        .drop("_id")
    )
    reasons = F.array(
        F.when(F.col("race_id").isNull(), F.lit("null_race")),
        F.when(F.col("race_id").isNotNull() & F.col("race_ok").isNull(), F.lit("unknown_race")),
        F.when(F.col("driver_ok").isNull(), F.lit("unknown_driver")),
        F.when(F.col("constructor_ok").isNull(), F.lit("unknown_constructor")),
        F.when(F.col("id_rows") > 1, F.lit("repeated")),
    )
    return (
        checked.select("result_id", F.explode(reasons).alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def clean_results(results: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Results whose only possible reason is ``repeated``, once per result id."""
    failed = quarantine.where(F.col("reason") != "repeated").select("result_id").distinct()
    return (
        results.select(*RESULT_COLUMNS)
        .join(failed, "result_id", "left_anti")
        .dropDuplicates(["result_id"])
    )


def orphan_references(raw: dict[str, DataFrame]) -> DataFrame:
    """For each foreign key: rows, NULL values and values missing from the target.

    ``raw`` maps table names to raw DataFrames. Exactly one row per reference.
    Every table is read once for all its keys, whose values are counted before
    they are looked up.
    """
    def ids(table: str, columns: list[tuple[str, str]]) -> DataFrame:
        """(column_name, target, id) for each row of a table and each of its (column, target)."""
        return raw[table].select(F.inline(F.array(*(
            F.struct(
                F.lit(column).alias("column_name"), F.lit(target).alias("target"),
                F.col(column).cast("long").alias("id"),
            )
            for column, target in columns
        ))))

    values, known, wanted = [], [], []
    for table in dict.fromkeys(reference[0] for reference in REFERENCES):
        keys = [(column, target) for name, column, target, _ in REFERENCES if name == table]
        values.append(
            ids(table, keys).groupBy("column_name", "target", "id").agg(F.count("*").alias("n"))
            .withColumn("table_name", F.lit(table))
        )
        wanted += [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name")) for c, _ in keys]
    for target, target_id in dict.fromkeys(reference[2:] for reference in REFERENCES):
        known.append(ids(target, [(target_id, target)]).select("target", "id").distinct())
    found = reduce(DataFrame.unionByName, known).withColumn("known", F.lit(True))
    orphan = F.col("id").isNotNull() & F.col("known").isNull()
    totals = (
        reduce(DataFrame.unionByName, values)
        .join(found, ["target", "id"], "left")
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("id").isNull(), F.col("n"))).alias("null_rows"),
            F.sum(F.when(orphan, F.col("n"))).alias("orphan_rows"),
        )
    )
    spark = totals.sparkSession
    references = spark.range(1).select(F.inline(F.array(*wanted)))
    return references.join(totals, ["table_name", "column_name"], "left").na.fill(0)


def duplicate_rows_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, repeated rows and keys with conflicting rows.

    One aggregation chain per table: distinct rows with their repeat counts,
    then per key the number of different rows, then the table totals. Rows are
    clustered on the key once, which serves both groupings with one shuffle.
    """
    rows = []
    for table, key in TABLE_KEYS.items():
        df = raw[table]
        per_key = (
            df.repartition(*key)
            .groupBy(*df.columns)
            .agg(F.count(F.lit(1)).alias("_n"))
            .groupBy(*key)
            .agg(F.count(F.lit(1)).alias("_versions"), F.sum("_n").alias("_rows"))
        )
        rows.append(
            per_key.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.sum("_versions"), F.lit(0)).cast("long").alias("distinct_rows"),
                F.count(F.when(F.col("_versions") > 1, True)).alias("conflicting_keys"),
            ).select(
                F.lit(table).alias("table_name"), "rows", "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                "conflicting_keys",
            )
        )
    return reduce(DataFrame.unionByName, rows)


def lap_time_text_check(lap_times: DataFrame) -> DataFrame:
    """Distinct lap rows whose time text is missing, malformed or disagrees with ms."""
    parsed = lap_time_ms("time")
    reason = (
        F.when(F.col("time").isNull(), "missing_time")
        .when(F.col("milliseconds").isNull(), "missing_ms")
        .when(~F.col("time").rlike(LAP_TIME_REGEX), "bad_text")
        .when(~parsed.eqNullSafe(F.col("milliseconds")), "mismatch")
    )
    return (
        lap_times.select("race_id", "driver_id", "lap", "position", "time", "milliseconds")
        .dropDuplicates()
        .select("race_id", "driver_id", "lap", "time", "milliseconds", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def unparsed_race_times(raw_races: DataFrame) -> DataFrame:
    """Per season: races, parsed start times, missing times and unreadable ones."""
    ts = race_timestamp("date", "time")
    no_time = F.col("time").isNull() | (F.col("time") == "\\N")
    return raw_races.groupBy(F.col("year").alias("race_year")).agg(
        F.count(F.lit(1)).alias("races"),
        F.count(ts).alias("parsed"),
        F.count(F.when(no_time, True)).alias("no_time"),
        F.count(F.when(ts.isNull() & ~no_time, True)).alias("unreadable"),
    )


def duplicate_driver_candidates(raw_drivers: DataFrame) -> DataFrame:
    """Pairs of driver ids with the same normalised name and birth date.

    The self-join is on (name key, birth date), so only drivers who already
    share both are paired.
    """
    keyed = raw_drivers.where(F.col("dob").isNotNull()).select(
        F.col("driverId").alias("driver_id"),
        name_key(F.col("name.forename"), F.col("name.surname")).alias("name_key"),
        "dob",
    ).where(F.col("name_key").isNotNull())
    a = keyed.withColumnRenamed("driver_id", "driver_a")
    b = keyed.withColumnRenamed("driver_id", "driver_b")
    return (
        a.join(b, ["name_key", "dob"])
        .where(F.col("driver_a") < F.col("driver_b"))
        .select("driver_a", "driver_b")
        .distinct()
    )


def _raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    t = Tables.from_parquet(spark, source_dir)
    return {name: t.raw(name) for name in DATASETS}


def _quarantine(t: Tables) -> DataFrame:
    return validate_results(
        t.processed("results"), t.processed("races"), t.processed("drivers"),
        t.processed("constructors"),
    )


def validate_results_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the quarantine table of failing results and return it as read back."""
    path = f"{new_work_dir(spark, 'quality')}/results_quarantine"
    write_parquet(_quarantine(Tables.from_parquet(spark, source_dir)), path)
    return read_parquet(spark, path)


def clean_results_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the clean results table and return it as read back."""
    t = Tables.from_parquet(spark, source_dir)
    path = f"{new_work_dir(spark, 'quality')}/results_clean"
    write_parquet(clean_results(t.processed("results"), _quarantine(t)), path)
    return read_parquet(spark, path)


def orphan_references_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and dangling foreign keys of every reference."""
    return orphan_references(_raw(spark, source_dir))


def duplicate_rows_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated rows and conflicting keys per table."""
    return duplicate_rows_report(_raw(spark, source_dir))


def lap_time_text_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lap rows whose time text and milliseconds disagree."""
    return lap_time_text_check(Tables.from_parquet(spark, source_dir).processed("lap_times"))


def unparsed_race_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and unreadable race start times per season."""
    return unparsed_race_times(Tables.from_parquet(spark, source_dir).raw("races"))


def duplicate_driver_candidates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver ids that look like the same person."""
    return duplicate_driver_candidates(Tables.from_parquet(spark, source_dir).raw("drivers"))


# Reference query for validate_results.
VALIDATE_RESULTS_SQL = """
SELECT DISTINCT resultId AS result_id, reason FROM (
  SELECT s.resultId, 'null_race' AS reason FROM results s WHERE s.raceId IS NULL
  UNION ALL
  SELECT s.resultId, 'unknown_race' FROM results s
  WHERE s.raceId IS NOT NULL AND s.raceId NOT IN (SELECT raceId FROM races)
  UNION ALL
  SELECT s.resultId, 'unknown_driver' FROM results s
  WHERE s.driverId IS NULL OR s.driverId NOT IN (SELECT driverId FROM drivers)
  UNION ALL
  SELECT s.resultId, 'unknown_constructor' FROM results s
  WHERE s.constructorId IS NULL
     OR s.constructorId NOT IN (SELECT constructorId FROM constructors)
  UNION ALL
  SELECT resultId, 'repeated' FROM results GROUP BY resultId HAVING count(*) > 1)
"""

# Reference query for clean_results.
CLEAN_RESULTS_SQL = f"""
SELECT DISTINCT ON (resultId) resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, number, grid, position, positionText AS position_text,
       positionOrder AS position_order, points, laps, time, milliseconds,
       fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
       fastestLapSpeed AS fastest_lap_speed
FROM results
WHERE resultId NOT IN (SELECT result_id FROM ({VALIDATE_RESULTS_SQL}) WHERE reason <> 'repeated')
"""

# Reference query for orphan_references.
ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {tc} FROM {tt} "
    f"WHERE {tc} IS NOT NULL)) AS orphan_rows FROM {t}"
    for t, c, tt, tc in REFERENCES
)

# Reference query for duplicate_rows_report.
DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS repeated_rows, "
    f"(SELECT count(*) FROM (SELECT {', '.join(k)} FROM (SELECT DISTINCT * FROM {t}) "
    f"GROUP BY ALL HAVING count(*) > 1)) AS conflicting_keys"
    for t, k in TABLE_KEYS.items()
)

# Reference query for lap_time_text_check.
LAP_TIME_TEXT_CHECK_SQL = """
WITH l AS (SELECT DISTINCT * FROM lap_times),
v AS (SELECT *, CASE WHEN regexp_full_match(time, '[0-9]+:[0-5][0-9]\\.[0-9]{3}') THEN
          CAST(split_part(time, ':', 1) AS BIGINT) * 60000
          + CAST(split_part(split_part(time, ':', 2), '.', 1) AS BIGINT) * 1000
          + CAST(split_part(time, '.', 2) AS BIGINT) END AS ms FROM l)
SELECT raceId AS race_id, driverId AS driver_id, lap, time, milliseconds,
       CASE WHEN time IS NULL THEN 'missing_time' WHEN milliseconds IS NULL THEN 'missing_ms'
            WHEN ms IS NULL THEN 'bad_text' ELSE 'mismatch' END AS reason
FROM v WHERE time IS NULL OR milliseconds IS NULL OR ms IS NULL OR ms <> milliseconds
"""

# Reference query for unparsed_race_times.
UNPARSED_RACE_TIMES_SQL = """
WITH r AS (
  SELECT year, time,
         CASE WHEN regexp_full_match(date || ' ' || time,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM races)
SELECT year AS race_year, count(*) AS races, count(ts) AS parsed,
       count(*) FILTER (WHERE time IS NULL OR time = '\\N') AS no_time,
       count(*) FILTER (WHERE ts IS NULL AND time IS NOT NULL AND time <> '\\N') AS unreadable
FROM r GROUP BY 1
"""

# Reference query for duplicate_driver_candidates.
DUPLICATE_DRIVER_CANDIDATES_SQL = """
WITH k AS (
  SELECT driverId, dob, lower(trim(nfc_normalize(name.forename))) AS f,
         lower(trim(nfc_normalize(name.surname))) AS s
  FROM drivers WHERE dob IS NOT NULL AND name.forename IS NOT NULL AND name.surname IS NOT NULL)
SELECT DISTINCT a.driverId AS driver_a, b.driverId AS driver_b
FROM k a JOIN k b ON a.f = b.f AND a.s = b.s AND a.dob = b.dob AND a.driverId < b.driverId
"""
