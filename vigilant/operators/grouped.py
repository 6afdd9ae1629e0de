"""Run a pandas function per group without per-group transfer overhead.

``applyInPandas`` ships every group to Python as its own Arrow batch, which
costs milliseconds per group and dominates when groups are many and small.
``group_map`` instead hash-partitions on the group keys, sorts each
partition by keys and order, and streams Arrow batches through
``mapInPandas``; groups are cut out of the batches in Python, a group
straddling two batches is carried over, and memory holds at most one
batch plus one group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def _boundaries(frame: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Start positions of key runs in a frame sorted by ``keys``."""
    change = np.zeros(len(frame), dtype=bool)
    change[0] = True
    for k in keys:
        col = frame[k].to_numpy()
        change[1:] |= col[1:] != col[:-1]
    return np.flatnonzero(change)


def group_map(df: DataFrame, keys: list[str], order: list[str],
              fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType,
              partitions: int | None = None) -> DataFrame:
    """Apply ``fn`` to each group of ``keys`` (rows sorted by ``order``)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for batch in batches:
            if batch.empty:
                continue
            frame = batch if carry is None else pd.concat([carry, batch], ignore_index=True)
            starts = _boundaries(frame, keys)
            ends = list(starts[1:]) + [len(frame)]
            out = [fn(frame.iloc[s:e].reset_index(drop=True)) for s, e in zip(starts[:-1], ends[:-1])]
            carry = frame.iloc[starts[-1]:].reset_index(drop=True)
            out = [o for o in out if o is not None and len(o)]
            if out:
                yield pd.concat(out, ignore_index=True)[names]
        if carry is not None and len(carry):
            last = fn(carry)
            if last is not None and len(last):
                yield last[names]

    return (df.repartition(n, *keys).sortWithinPartitions(*keys, *order)
            .mapInPandas(run, schema))


def map_whole_groups(df: DataFrame, keys: list[str], order: list[str], columns: list[str],
                     fn: Callable[[pd.DataFrame, np.ndarray, np.ndarray], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to many groups at once, for work that numpy does on all their rows together.

    ``fn`` gets rows of whole groups (``keys`` and ``columns``), sorted by keys and
    ``order``, with the start and the end of each row's group.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def applied(frame: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
        sizes = np.diff(bounds, append=len(frame))
        return fn(frame, np.repeat(bounds, sizes), np.repeat(bounds + sizes, sizes))[names]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = []
        for batch in batches:
            if batch.empty:
                continue
            bounds = _boundaries(batch, keys)
            continues = rest and all(rest[-1][k].iat[-1] == batch[k].iat[0] for k in keys)
            if continues and len(bounds) == 1:
                rest.append(batch)
                continue
            whole = pd.concat([*rest, batch.iloc[:bounds[-1]]], ignore_index=True)
            rest = [batch.iloc[bounds[-1]:]]
            if len(whole):
                yield applied(whole, _boundaries(whole, keys))
        if rest:
            last = pd.concat(rest, ignore_index=True)
            yield applied(last, _boundaries(last, keys))

    return (df.repartition(*keys).sortWithinPartitions(*keys, *order).select(*keys, *columns)
            .mapInPandas(run, schema))
