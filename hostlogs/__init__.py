"""hostlogs: syslog analytics on Apache Spark.

Subpackages:

* ``functions``: Column expressions (selection tests, parsing helpers, stamps);
* ``sources``: readers for the landed tables and text folders, writers;
* ``operators``: DataFrame-to-DataFrame jobs (parsing, counts, users, errors,
  words, time, sketches, graph questions);
* ``plans``: ready-made jobs over a folder of tables, ``(spark, tables_dir)``;
* ``streaming``: Structured Streaming versions and the batch-by-batch merge.
"""

__version__ = "0.1.0"
