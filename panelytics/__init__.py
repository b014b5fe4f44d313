"""Panel analytics for wage, food-price and macro statistics on Apache Spark.

The package turns raw statistics-office feeds (weekly food prices, quarterly
payroll figures, yearly macro indicators and their code lists) into clean
tables, yearly marts and answers to questions such as "do wages fall in some
industries?" or "did food prices outgrow wages in some year?".

Layout:

* ``sources``   - declared schemas, reading with schema checks, stored tables.
* ``functions`` - exact decimal arithmetic and small column expressions.
* ``operators`` - reusable DataFrame operators (latest version per key,
  rule-based validation, series lag/lead, ranking, trends, clustering).
* ``plans``     - the analyses themselves, as functions of DataFrames.
* ``streaming`` - Structured Streaming ingestion and incremental jobs.
* ``jobs``      - one function per named query, taking ``(spark, root)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
