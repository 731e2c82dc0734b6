"""A set of query vectors against all vectors, block by block.

Vectors and queries are dealt to blocks by a hash of their id.  Each pair of a
query block and a vector block is one group of bounded size, in which a search
of any kind finds the nearest few; the best of all groups are merged per query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Search within a pair of blocks: (query ids, query vectors, ids, vectors) to
# (query number, vector number, score) arrays.  Ids rise strictly.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (of doubles) of the rows with an id and a vector of at
    least one component, all of them finite numbers."""
    values = F.col(vector_col).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col(id_col).isNotNull() & (F.size(values) > 0) & finite).select(
        F.col(id_col).cast("long").alias("id"), values.alias("vector")
    )


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors in the order of ids; of repeated ids the first row."""
    ids, first = np.unique(table["id"].to_numpy(), return_index=True)
    flat = table["vector"].combine_chunks()
    flat = flat.flatten().to_numpy(zero_copy_only=False)
    return ids, flat.reshape(len(table), -1)[first]


def search_blocks(
    usable: DataFrame, is_query: Column, search: Search, k: int, score_type: str,
    block_rows: int = 16_384, query_rows: int = 8_192,
) -> DataFrame:
    """The ``k`` best (``query_id``, ``rank``, ``vec_id``, ``score``) of each
    query, best first and ties to the smaller id.

    ``usable`` has the columns of ``usable_vectors``; all vectors must have the
    same length.  Rows that repeat an id count as one vector.
    """
    n, queries = usable.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    # Small tables are cut into as many blocks as there are cores to search them.
    spread = min(usable.sparkSession.sparkContext.defaultParallelism, n // 1024)
    blocks, query_blocks = max(1, spread, -(-n // block_rows)), max(1, -(-queries // query_rows))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    left = usable.filter(is_query).withColumns({"q": block(query_blocks), "b": every(blocks)})
    right = usable.withColumn("b", block(blocks)).withColumn("q", every(query_blocks))
    kind = pa.float64() if score_type == "double" else pa.int64()

    def run(asked: pa.Table, stored: pa.Table) -> pa.Table:
        found = ([], [], [])
        if len(asked) and len(stored):
            (query_ids, q), (ids, v) = _matrix(asked), _matrix(stored)
            query, vector, score = search(query_ids, q, ids, v)
            found = query_ids[query], ids[vector], score
        return pa.table([pa.array(x, t) for x, t in zip(found, (pa.int64(), pa.int64(), kind))], ["query_id", "vec_id", "score"])

    pairs = left.groupBy("q", "b").cogroup(right.groupBy("q", "b"))
    near = pairs.applyInArrow(run, f"query_id long, vec_id long, score {score_type}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def best_of_rows(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of each row's ``k`` largest entries above minus
    infinity; of equal entries the one further left."""
    k = min(k, scores.shape[1])
    limit = np.partition(scores, -k, axis=1)[:, -k][:, None]
    rows, cols = np.nonzero((scores >= limit) & (scores > -np.inf))
    order = np.lexsort((cols, -scores[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], cols[place < k]
