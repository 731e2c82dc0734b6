"""k-means segmentation of rows by numeric feature columns.

Spark MLlib's distributed k-means (k-means|| seeding, Lloyd iterations)
finds the centres.  The result is then made self-consistent with a few more
Lloyd rounds written as DataFrame expressions: each row takes the nearest
centre, centres move to their segment's mean, until the means stop moving.
On exit every row is nearest to its own segment's mean.  Each round is one
pass over the rows plus a k-row aggregate; only the k centres reach the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isclose

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.session import ensure_checkpoint_dir


def nearest_centre(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre by squared Euclidean distance (ties go to
    the smaller index)."""
    options = []
    for j, centre in enumerate(centres):
        dist = sum((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(cols, centre))
        options.append(F.struct(dist.alias("d"), F.lit(j).alias("j")))
    return F.array_min(F.array(*options)).getField("j").cast("int")


def assign_segments(
    df: DataFrame,
    cols: Sequence[str],
    k: int = 5,
    seed: int = 7,
    segment_col: str = "segment",
) -> DataFrame:
    """Return ``df`` with ``segment`` (0..k-1) from k-means on ``cols``."""
    ensure_checkpoint_dir(df.sparkSession)
    data = df.checkpoint(eager=True)  # reused by every round; survives executor loss
    vec = VectorAssembler(inputCols=list(cols), outputCol="_features").transform(data)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-9, featuresCol="_features").fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    while True:
        means = (
            data.withColumn(segment_col, nearest_centre(cols, centres))
            .groupBy(segment_col)
            .agg(*[F.avg(c).alias(c) for c in cols])
            .collect()
        )
        moved = [list(c) for c in centres]
        for row in means:
            moved[row[segment_col]] = [float(row[c]) for c in cols]
        # Every round that moves a row lowers the summed distance, so this ends.
        still = all(isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for old, new in zip(centres, moved) for a, b in zip(old, new))
        centres = moved
        if still:
            break
    return data.withColumn(segment_col, nearest_centre(cols, centres))
