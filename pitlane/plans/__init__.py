"""Jobs over the racing tables.

Each module holds pure DataFrame functions plus ``*_job(spark, source_dir)``
entry points that read the raw Parquet datasets of ``source_dir``, and a DuckDB
query per job stating what it must return:

* ``ingest``: dataset specs, loads, the all-tables refresh, processed-zone reads
* ``refresh``: race-partition refresh, keyed upsert, one race's partition read
* ``reports``: race calendar, race results, classification, publishing
* ``explore``: filters, the join family, cross join, column profiles, previews
* ``standings``, ``seasons``, ``qualifying``, ``dominance``: championship and
  season statistics
* ``laps``, ``pits``: settled laps, lap records, stints, pace, pit stops
* ``quality``: quarantine, clean results, dangling keys, repeats, text checks
* ``estimates``: sketch-based distinct counts, quantiles and heavy hitters
* ``networks``: PageRank, teammate components, degrees of separation
* ``models``: finishing-order and retirement-risk models
"""
