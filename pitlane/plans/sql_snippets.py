"""DuckDB SQL fragments shared by the reference queries kept beside each job.

Reference queries run in DuckDB over the raw tables, registered as views under
their dataset names, and state independently what each job must return.
"""

# A race's start as a timestamp: NULL unless date and time join into an exact,
# valid "yyyy-MM-dd HH:mm:ss".
RACE_TS = (
    "(CASE WHEN regexp_full_match(races.date || ' ' || races.time, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(races.date || ' ' || races.time, '%Y-%m-%d %H:%M:%S') END)"
)

# A driver's full name: NULL when the struct or either part is NULL.
FULL_NAME = "(drivers.name.forename || ' ' || drivers.name.surname)"

# Results counted once per resultId (rows sharing a resultId are copies).
ENTRIES = "(SELECT DISTINCT ON (resultId) * FROM results)"

# Laps settled to one row per (raceId, driverId, lap), as the lap jobs use them.
LAPS = """(
    SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY raceId, driverId, lap
            ORDER BY milliseconds ASC NULLS LAST, time ASC NULLS LAST, position ASC NULLS LAST
        ) AS rn
        FROM lap_times
    ) WHERE rn = 1
)"""
