"""quarry: Spark-native batch and streaming analytics.

Operators are plain functions from DataFrame to DataFrame (chain them with
``DataFrame.transform``); planning and execution are left to Spark.

Subpackages:

- ``sources``: table, file and message-topic readers and writers.
- ``functions``: column-level helpers (Protobuf and JSON payloads, text,
  dates, number formatting).
- ``operators``: relational building blocks (cleaning, joins, aggregates,
  windows, ordering, layout) and table-wide entity rules (allocation,
  booking, access, hierarchy, change application).
- ``streaming``: Structured Streaming jobs built from the same operators.
- ``plans``: end-to-end jobs over named tables, one function per job taking
  ``(spark, base_dir)``.
"""

__version__ = "0.1.0"
