"""Helpers shared by the operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.session import workspace

# Bytes to the bytes of normal form: A-Z become a-z; digits, letters and all
# bytes of non-ASCII characters stay; every other ASCII character is a blank.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of letters, digits and non-ASCII characters, as UTF-8."""
    return (text or "").encode().translate(WORD_BYTES).split()


def bounded(
    batches: Iterable[pa.RecordBatch], column: int | str, most: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts in ``column`` take about ``most`` bytes
    each time, or are one text; a batch of long documents then needs no more
    memory than one of short ones."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def free_names(docs: DataFrame, *names: str) -> list[str]:
    """``names``, with as many underscores in front as ``docs`` needs to have no
    column of that name."""
    longest = max((len(c) - len(c.lstrip("_")) for c in docs.columns), default=0)
    return ["_" * (longest + 1) + name for name in names]


def row_key(docs: DataFrame, id_col: str) -> Column:
    """A key that tells rows apart unless they are equal in all columns, also
    rows with the same id or none.  It is never NULL; the smallest id comes
    first, rows without an id last."""
    # Maps have no hash of their own.
    content = [
        F.to_json(F.struct(docs[f"`{f.name}`"])) if "map<" in f.dataType.simpleString() else docs[f"`{f.name}`"]
        for f in docs.schema
    ]
    return F.struct(F.col(id_col).isNull().alias("without_id"), F.col(id_col).alias("id"), F.xxhash64(*content).alias("content"))


def one_of_equal(keyed: DataFrame, repeated: DataFrame, key: str) -> DataFrame:
    """``keyed`` with one row for each ``key`` in ``repeated``, the keys that
    several equal rows have.  Only these rows are grouped, and each task reduces
    its own before the shuffle."""
    copies = keyed.join(repeated, key, "left_semi").dropDuplicates([key])
    return keyed.join(repeated, key, "left_anti").unionByName(copies)


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back: later steps
    neither recompute it nor depend on the executors that made it."""
    path = workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
