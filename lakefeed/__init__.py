"""lakefeed: change feeds and event logs into keyed, partitioned Parquet tables on Spark.

Subpackages: ``sources`` (topic streams and exports), ``functions`` (column
expressions), ``operators`` (DataFrame transforms), ``sinks`` (keyed tables
and catalog), ``streaming`` (``foreachBatch`` jobs) and ``plans`` (ready-made
queries over a folder of tables).
"""
