"""weft: web-log, text and click-stream analytics on Spark DataFrames.

The package is organised by role:

* ``weft.sources``   -- reading and writing tables, text, JSON, Parquet, catalog and JDBC.
* ``weft.functions`` -- Column expressions (tokenising, strict parsing, lengths) and
  user functions callable from SQL.
* ``weft.operators`` -- reusable DataFrame-to-DataFrame operators (counts, joins,
  cogroup, rankings, sorts).
* ``weft.plans``     -- the batch jobs: forum web-log report, people and score
  records, text files, purchase logs.
* ``weft.streaming`` -- Structured Streaming sources, operators, sinks and jobs.

Every job is a lazy Spark plan; nothing is collected to the driver.
"""

__version__ = "0.1.0"
