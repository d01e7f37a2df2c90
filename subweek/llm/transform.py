"""A Burrows-Wheeler order of many aligned strings, built column by column."""

from __future__ import annotations

import numpy as np

#: Stands where a string has no byte; never part of UTF-8.
NONE = 255


def shared_windows(strings: list[bytes], anchor: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """String and start of every window that another string has at the same distance from its anchor.

    Each round, from the last column to the first, puts one more byte in front
    of every string's suffix.  A stable sort by that byte turns the order of
    the suffixes into that of the longer ones, and the least common prefix
    between two neighbours gives theirs.  Time grows with the number of bytes.
    """
    size = np.array([len(s) for s in strings], np.int64)
    row = np.repeat(np.arange(len(size)), size)
    shift = anchor.max(initial=0) - anchor
    at = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + shift[row]
    columns = np.full((at.max(initial=-1) + 1, len(size)), NONE, np.uint8)
    columns[at, row] = np.frombuffer(b"".join(strings), np.uint8)

    order, common = np.arange(len(size)), np.zeros(len(size) + 1, np.int32)
    found = [np.zeros((2, 0), np.int64)]
    for column in range(len(columns) - 1, -1, -1):
        front = columns[column, order]
        by = np.argsort(front, kind="stable")
        front, order = front[by], order[by]
        same = (front[1:] == front[:-1]) & (front[1:] != NONE)
        # Each slice runs from behind one string to the next with the same byte.
        common[1:-1] = np.where(same, 1 + np.minimum.reduceat(common, by + 1)[:-1], 0)
        alike = common >= window
        if alike.any():
            alike = alike[:-1] | alike[1:]
            found.append(np.stack([order[alike], column - shift[order[alike]]]))
    row, at = np.concatenate(found, axis=1)
    order = np.lexsort((at, row))
    return row[order], at[order]
