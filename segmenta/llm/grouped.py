"""Read the groups of a sorted partition without starting Python once per group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def grouped(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of each key together in one partition, in order."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def whole_groups(frames: Iterator[pd.DataFrame], *keys: str) -> Iterator[pd.DataFrame]:
    """Frames of a sorted partition, cut so that each holds only whole groups."""
    held: list[pd.DataFrame] = []
    for f in frames:
        if f.empty:
            continue
        last = np.logical_and.reduce([(f[k] == f[k].iloc[-1]).to_numpy() for k in keys])
        if last.all() and held and all(held[-1][k].iloc[-1] == f[k].iloc[-1] for k in keys):
            held.append(f)
            continue
        cut = int(np.argmax(last))
        yield pd.concat([*held, f.iloc[:cut]], ignore_index=True)
        held = [f.iloc[cut:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def group_slices(f: pd.DataFrame, *keys: str) -> Iterator[tuple[int, int]]:
    """First and end row of each group of a sorted frame."""
    if len(f):
        new = np.logical_or.reduce([f[k].to_numpy()[1:] != f[k].to_numpy()[:-1] for k in keys])
        cuts = [0, *(np.flatnonzero(new) + 1), len(f)]
        yield from zip(cuts, cuts[1:])


def group_pieces(frames: Iterator[pd.DataFrame], *keys: str, column: str, size: int) -> Iterator[pd.DataFrame]:
    """Frames of a sorted partition, cut between groups so that ``column`` has about
    ``size`` bytes in each; a larger group is a frame of its own."""
    for f in whole_groups(frames, *keys):
        if f.empty:
            continue
        lengths = f[column].str.len().to_numpy()
        begin = np.array([a for a, _ in group_slices(f, *keys)])
        piece = (np.cumsum(lengths) - lengths)[begin] // size
        cuts = [0, *begin[1:][np.diff(piece) != 0], len(f)]
        yield from (f.iloc[a:b].reset_index(drop=True) for a, b in zip(cuts, cuts[1:]))
