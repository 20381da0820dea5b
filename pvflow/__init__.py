"""pvflow: behaviour-stream analytics and keyed table loads on Apache Spark.

The package turns a message topic of JSON behaviour events into hourly page
views and exact unique visitors, lands the stream in catalogued Parquet tables,
and loads warehouse tables into wide-column layouts under natural or hashed
row keys.  Everything is expressed with DataFrames, Spark SQL and Structured
Streaming so Catalyst plans the work and it scales with the cluster.

Sub-packages:

* ``sources``   - topic readers and JSON decoding, text files, catalog tables.
* ``functions`` - column expressions: hour labels, row keys, cell codecs, words.
* ``operators`` - DataFrame -> DataFrame transforms (aggregates, keyed merges).
* ``sinks``     - JDBC upsert, wide-column snapshots, partition commit, text.
* ``streaming`` - Structured Streaming jobs with checkpoints.
* ``plans``     - end-to-end jobs over named input tables.
"""

__version__ = "0.1.0"
