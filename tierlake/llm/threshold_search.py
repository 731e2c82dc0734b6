"""Exact largest inner products with the threshold algorithm.

Vectors of integers are kept in one sorted list per dimension.  A query reads
all lists side by side, from the top where its component is positive and from
the bottom where it is negative.  Whatever it meets is scored in full.  No
vector still unread can score more than the query does with the values at the
lists' current depth, so reading stops once that bound is below the worst score
kept.

Queries of a block read in step: the depth doubles each time, and the vectors
met by any query still reading are scored for all of these in one product.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.vector_blocks import best_of_rows, search_blocks, usable_vectors

# Scores up to here are exact in doubles.
EXACT = 2.0**53


def threshold_search(
    queries: np.ndarray, stored: np.ndarray, k: int, own: np.ndarray, together: int = 256, first: int = 64
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) of each query's ``k`` largest inner products,
    ties to the smaller vector number; ``own`` is the vector number that a
    query leaves out, or -1."""
    n = len(stored)
    order = np.argsort(stored, axis=0, kind="stable")
    lists = np.take_along_axis(stored, order, axis=0)
    found = []
    for start in range(0, len(queries), together):
        reading = np.arange(start, min(start + together, len(queries)))
        scores = np.full((len(reading), n), -np.inf)
        seen, depth = np.zeros(n, dtype=bool), first
        while len(reading):
            depth = min(depth, n)
            q = queries[reading]
            met = np.zeros(n, dtype=bool)
            met[order[n - depth :, (q > 0).any(0)]] = True
            met[order[:depth, (q < 0).any(0)]] = True
            if not depth < n:
                met[:] = True  # also what no list of a query with zeros holds
            new = np.flatnonzero(met & ~seen)
            seen |= met
            scores[:, new] = q @ stored[new].T
            mine = np.flatnonzero(own[reading] >= 0)
            scores[mine, own[reading][mine]] = -np.inf
            # An unread vector may still equal the bound, so only less will do.
            bound = np.maximum(q, 0) @ lists[n - depth] + np.minimum(q, 0) @ lists[depth - 1]
            worst = np.partition(scores, -min(k, n), axis=1)[:, -min(k, n)]
            done = (bound < worst) | (depth == n)
            if done.any():
                rows, cols = best_of_rows(scores[done], k)
                found.append((reading[done][rows], cols, scores[done][rows, cols]))
                reading, scores = reading[~done], scores[~done]
            depth *= 2
    return tuple(map(np.concatenate, zip(*found)))


def whole_number_search(
    queries: np.ndarray, stored: np.ndarray, k: int, own: np.ndarray, together: int = 16
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``threshold_search``, for products too large for doubles: all vectors are
    scored in 64-bit whole numbers."""
    found, stored, places = [], stored.astype(np.int64).T, np.arange(len(stored))
    for start in range(0, len(queries), together):
        for query, scores in enumerate(queries[start : start + together].astype(np.int64) @ stored, start):
            others = places[places != own[query]]
            best = others[np.lexsort((others, -scores[others]))[:k]]
            found.append((np.full(len(best), query), best, scores[best]))
    return tuple(map(np.concatenate, zip(*found)))


def largest_products(
    vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` largest inner products of each row that ``is_query`` (a
    condition on ``id``) selects with all other rows, where a component x
    counts as floor(scale * x): ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``.

    NULL vectors and those with a NULL or non-finite component take no part;
    ties go to the smaller id.  Rows that repeat an id count as one vector.
    An empty table has an empty result.  Scores that may be 2**63 or more, which
    no whole number column holds, fail the job.
    """

    def search(query_ids, queries, ids, stored):
        largest = np.abs(queries).max(initial=0) * np.abs(stored).max(initial=0) * stored.shape[1]
        if largest >= 2.0**63:
            raise OverflowError(f"inner products of up to {largest:g} are no 64-bit numbers")
        at = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
        own = np.where(ids[at] == query_ids, at, -1)
        exact = threshold_search if largest <= EXACT else whole_number_search
        query, vector, score = exact(queries, stored, k, own)
        return query, vector, score.astype(np.int64)

    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    usable = usable_vectors(vectors, id_col, vector_col).withColumn("vector", whole)
    return search_blocks(usable, is_query, search, k, "long")
