"""urbanlens: profiling, cleaning and analysis of city service-request tables on Spark.

Every operator is a DataFrame transformation built from native Spark expressions:

- ``functions``: column expressions (cell base types, semantic rules, text cleaning).
- ``sources``: readers and writers for the request extract, register, gazetteer and census responses.
- ``operators``: table-level transformations (row ids, melting, profiling, linkage, census, density).
- ``plans``: ready-made jobs, one per analysis, each taking ``(spark, root)`` where ``root`` is the
  folder holding the tables.
- ``streaming``: Structured Streaming versions of ingestion and running counts.
"""

__version__ = "0.1.0"
