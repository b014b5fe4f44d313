"""Bounded samples of labelled texts, from which the classifiers learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelytics.llm.storage import stored


def hashed_share(column: str, share: float | Column) -> Column:
    """Whether a row is in a sample of this share of all values of ``column``.

    A value's hash decides, so the choice doesn't depend on how rows are partitioned.
    """
    return F.pmod(F.xxhash64(column), F.lit(1 << 30)) < share * (1 << 30)


def sample_texts(labelled: DataFrame, label: str, most: int) -> tuple[DataFrame, dict[int, float]]:
    """About ``most`` different texts of each label, 0 or 1, and the share of each label's texts they are.

    The sample is stored, with the columns ``label`` and text.  Null texts and other
    labels are left out; a text with both labels counts as 1.
    """
    labelled = (labelled.select(F.col(label).cast("int").alias(label), "text")
                .filter(F.col(label).isin(0, 1) & F.col("text").isNotNull())
                .groupBy("text").agg(F.max(label).alias(label)).select(label, "text"))
    shares = {r[label]: min(1.0, most / r["count"]) for r in labelled.groupBy(label).count().collect()}
    share = F.when(F.col(label) == 1, shares.get(1, 1.0)).otherwise(shares.get(0, 1.0))
    return stored(labelled.filter(hashed_share("text", share)), "labelled-texts"), shares
