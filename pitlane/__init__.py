"""pitlane: batch and streaming analytics over motor-racing data on Apache Spark.

Raw datasets (circuits, races, constructors, drivers, results, pit stops, lap
times, qualifying) are read under declared schemas, conformed into processed
Parquet tables with audit stamps, and joined into reports. Every job is a
DataFrame plan that Spark distributes; see the README for the job list.
"""

__version__ = "0.1.0"
