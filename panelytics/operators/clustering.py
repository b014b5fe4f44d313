"""k-means by iterated nearest-centre assignment (Lloyd's algorithm) on a DataFrame.

Points stay in Spark.  Each round the k centres (k numbers per feature, never
the points) come back to the driver and are inlined as literals into the
distance expressions, so assignment is a projection and the centre update a
grouped mean - no join and no pairing of points.  The plan is checkpointed
every few rounds to keep its lineage short.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelytics.session import shared_dir


def _nearest(features: Sequence[str], centres: list[list[float]]) -> Column:
    dists = []
    for centre in centres:
        d = None
        for f, c in zip(features, centre):
            term = (F.col(f) - F.lit(float(c))) * (F.col(f) - F.lit(float(c)))
            d = term if d is None else d + term
        dists.append(d)
    expr = None
    for i, d in enumerate(dists):
        best = F.lit(True)
        for j, other in enumerate(dists):
            if j < i:
                best = best & (d < other)
            elif j > i:
                best = best & (d <= other)
        expr = F.when(best, F.lit(i)) if expr is None else expr.when(best, F.lit(i))
    return expr.otherwise(F.lit(len(centres) - 1))


def kmeans(points: DataFrame, key: str, features: Sequence[str], k: int = 3,
           max_rounds: int = 100, checkpoint_every: int = 10) -> DataFrame:
    """Cluster ``points`` (one row per ``key``) on ``features``.

    Start centres are the features of the first ``k`` points in ascending
    ``key`` order.  Each round assigns every point to its nearest centre
    (squared Euclidean distance; ties go to the lower cluster number) and
    moves each centre to its members' mean; an empty cluster keeps its centre.
    Stops when no assignment changes or after ``max_rounds`` rounds.  Returns
    the points with ``cluster`` (0..k-1) and ``centre_<feature>`` columns; without
    points an empty result.
    """
    shared_dir(points.sparkSession)  # make sure checkpoints have a home
    points = points.checkpoint()
    start = points.orderBy(F.col(key).asc()).limit(k).collect()
    if not start:
        return points.select("*", F.lit(None).cast("int").alias("cluster"),
                             *[F.lit(None).cast("double").alias(f"centre_{f}") for f in features])
    centres = [[row[f] for f in features] for row in start]
    current = points.withColumn("cluster", _nearest(features, centres))
    for round_no in range(1, max_rounds + 1):
        means = {row["cluster"]: [row[f"_m_{f}"] for f in features]
                 for row in current.groupBy("cluster")
                 .agg(*[F.avg(f).alias(f"_m_{f}") for f in features]).collect()}
        centres = [means.get(i, centres[i]) for i in range(len(centres))]
        nxt = current.withColumn("_next", _nearest(features, centres))
        if round_no % checkpoint_every == 0:
            nxt = nxt.checkpoint()
        changed = nxt.where(F.col("_next") != F.col("cluster")).limit(1).count()
        current = nxt.drop("cluster").withColumnRenamed("_next", "cluster")
        if changed == 0:
            break
    out = current
    for i, centre in enumerate(centres):
        for f, c in zip(features, centre):
            out = out.withColumn(f"_c{i}_{f}", F.lit(float(c)))
    for f in features:
        pick = None
        for i in range(len(centres)):
            cond = F.col("cluster") == i
            pick = (F.when(cond, F.col(f"_c{i}_{f}")) if pick is None
                    else pick.when(cond, F.col(f"_c{i}_{f}")))
        out = out.withColumn(f"centre_{f}", pick)
    return out.drop(*[f"_c{i}_{f}" for i in range(len(centres)) for f in features])
