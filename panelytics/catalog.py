"""The analysis's tables and views under their names.

Tables are stored results; views are named queries over the source tables, some over
other views, and always show the current data.  :func:`panelytics.jobs.open_catalog`
makes all of them readable in a session, also one that starts after the session that
stored the tables has ended:

    catalog = jobs.open_catalog(spark, "/data/panel")
    catalog.read("growth_gaps")
    spark.sql(f"SELECT * FROM {catalog.sql_name('mart')}")

Names are registered with a prefix of their own for each source folder, so tables and
views that a user has under the same plain names stay as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelytics.sources.tables import read_stored


class Catalog:
    """Relations of one source folder, registered in a session under prefixed names."""

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, str],
                 views: Mapping[str, Callable[[Catalog], DataFrame]]):
        """``tables`` maps names to where they are stored, ``views`` names to their queries.

        A view's query gets the catalogue and may read what was named before it.
        """
        self.spark = spark
        self.prefix = f"panelytics_{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:12]}"
        self.kinds: dict[str, str] = {}
        for name, folder in tables.items():
            self._register(name, "table", read_stored(spark, folder))
        for name, query in views.items():
            self._register(name, "view", query(self))

    def _register(self, name: str, kind: str, df: DataFrame) -> None:
        df.createOrReplaceTempView(self.sql_name(name))
        self.kinds[name] = kind

    def sql_name(self, name: str) -> str:
        """The name to use in SQL statements of this session."""
        return f"{self.prefix}_{name}"

    def read(self, name: str) -> DataFrame:
        if name not in self.kinds:
            raise KeyError(f"no table or view named {name}")
        return self.spark.table(self.sql_name(name))

    def summary(self) -> DataFrame:
        """One row per relation: its kind, number of rows and first and last year, as read by name."""
        rows = None
        for name, kind in self.kinds.items():
            row = self.read(name).agg(F.count(F.lit(1)).alias("n_rows"), F.min("year").cast("int").alias("first_year"),
                                      F.max("year").cast("int").alias("last_year"))
            row = row.select(F.lit(name).alias("relation"), F.lit(kind).alias("kind"), "*")
            rows = row if rows is None else rows.unionByName(row)
        return rows

