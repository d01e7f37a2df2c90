"""Finds benchmark passages in documents by a prefix-filtered set join.

An item is cut into windows of ``window`` words.  A document contains a
window only if it contains all of the window's shingles, so it is enough to
look for one of them, and the rarest gives the fewest candidates.  A
candidate must leave room for the whole window at the shingle's place in it,
and is then compared with it word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from subweek.sources.storage import checkpointed
from subweek.llm.spans import BYTE_VALUES, byte_table, running, span_hash, text_chunks, words

WINDOW = 13
SHINGLE = 3
#: Words of benchmark text sent to the tasks at a time.
BLOCK_WORDS = 1_000_000

#: Words are runs of ASCII letters and digits and of all other characters outside ASCII.
WORD_BYTES = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each lower-cased word and the number of words before each text."""
    start, end, before = words(data, offsets, WORD_BYTES)
    return span_hash(running(LOWER_VALUES[data]), start, end), before


class Windows:
    """The distinct windows of some items, found by their rarest shingles."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int, shingle: int):
        found: dict[tuple[int, ...], set[int]] = defaultdict(set)
        self.ids = sorted({i for i, _ in items if i is not None})
        number = {x: n for n, x in enumerate(self.ids)}
        for _, _, data, offsets in text_chunks(pa.array([t for _, t in items], pa.string()), 1 << 62):
            hashes, before = word_hashes(data, offsets)
            for (name, _), a, b in zip(items, before, before[1:]):
                own = hashes[a:b].tolist()
                for k in range(max(1, len(own) - window + 1)) if own else ():
                    found[tuple(own[k : k + window])].add(number.get(name, -1))
        self.words = np.zeros((len(found), window), np.uint64)
        self.length = np.array([len(w) for w in found], np.int64)
        self.items = list(map(sorted, found.values()))
        for row, w in zip(self.words, found):
            row[: len(w)] = w
        #: By shingle length: the sorted rarest shingles, their windows and places in them.
        self.prefix = {}
        for size in range(1, shingle + 1):
            those = np.flatnonzero(self.length == size if size < shingle else self.length >= size)
            if not len(those):
                continue
            grams = shingles(self.words[those].ravel(), size).reshape(-1)
            grams = np.append(grams, np.zeros(size - 1, np.uint64)).reshape(len(those), window)
            inside = np.arange(window) <= self.length[those, None] - size
            _, which, times = np.unique(grams, return_inverse=True, return_counts=True)
            counts = np.bincount(which.ravel(), inside.ravel(), len(times))[which.reshape(grams.shape)]
            place = np.where(inside, counts, np.inf).argmin(1)
            rarest = grams[np.arange(len(those)), place]
            order = np.argsort(rarest, kind="stable")
            maybe = np.zeros(1 << 20, bool)
            maybe[(rarest & np.uint64(0xFFFFF)).astype(np.int64)] = True
            self.prefix[size] = maybe, rarest[order], those[order], place[order]

    def find(self, hashes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start word and window number of every occurrence in texts of these words."""
        starts, numbers = [], []
        for size, (maybe, rarest, window, place) in self.prefix.items():
            if len(hashes) < size:
                continue
            grams = shingles(hashes, size)
            at = np.flatnonzero(maybe[(grams & np.uint64(0xFFFFF)).astype(np.int64)])
            low, high = np.searchsorted(rarest, grams[at]), np.searchsorted(rarest, grams[at], "right")
            each = high - low
            pick = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + np.repeat(low, each)
            starts.append(np.repeat(at, each) - place[pick])
            numbers.append(window[pick])
        if not starts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        start, number = np.concatenate(starts), np.concatenate(numbers)
        end = start + self.length[number]
        room = (start >= 0) & (end <= len(hashes))
        start, end, number = start[room], end[room], number[room]
        room = end <= before[np.searchsorted(before, start, "right")]
        start, number = start[room], number[room]
        same = np.ones(len(start), bool)
        for k in range(self.words.shape[1]):
            more = self.length[number] > k
            same &= ~more | (hashes[np.where(more, start + k, 0)] == self.words[number, k])
        return start[same], number[same]


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    at = np.arange(len(hashes) - size + 1)
    return span_hash(running(hashes), at, at + size)


def item_blocks(benchmark: DataFrame, item: str, text: str, most_words: int) -> Iterator[list]:
    """The benchmark's items in lists of about ``most_words`` words, the last one maybe empty."""
    block, size = [], 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text).cast("string")).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "") // 2 + 1
        if size >= most_words:
            yield block
            block, size = [], 0
    yield block


REPORT = "struct<n_words:bigint,n_hit:bigint,item_ids:array<string>,contaminated:boolean,hit_words:binary>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    shingle: int = SHINGLE,
    one_in: int = 20,
    block_words: int = BLOCK_WORDS,
    report: str = "contamination",
) -> DataFrame:
    """The documents with a struct column ``report`` that tells what they share with a benchmark.

    A window is ``window`` consecutive words of an item; a shorter item is one
    window.  Fields: ``n_words``; ``n_hit``, the document's words inside any
    occurrence of a window; ``item_ids``, the items with occurring windows,
    sorted as strings; ``contaminated``, whether at least one word in
    ``one_in`` is hit; ``hit_words``, a bit for each word, the first one highest.

    Only benchmark items travel to the tasks, in blocks of about
    ``block_words`` words; each further block is a further pass over the
    documents.  Null and empty texts have no words and are clean; items
    without words match nothing; items without an id count as hits only;
    repeated rows are judged alike; every other column is kept as it is
    (one already named ``report`` is replaced).
    """
    documents = documents.drop(report)
    context = documents.sparkSession.sparkContext
    out, at = documents, documents.columns.index(text)
    schema = StructType([*documents.schema.fields, *documents.sparkSession.range(0).select(F.lit(None).cast(REPORT).alias(report)).schema])
    for k, block in enumerate(item_blocks(benchmark, item, item_text, block_words)):
        sent = context.broadcast(Windows(block, window, shingle))
        out = (checkpointed(out) if k else out).mapInArrow(_marker(sent, at, len(documents.columns), one_in), schema)
    return out


def _marker(sent, at: int, columns: int, one_in: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows: Windows = sent.value
        ids = np.array(windows.ids, object)
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(at)):
                hashes, before = word_hashes(data, offsets)
                start, number = windows.find(hashes, before)
                row = np.searchsorted(before, start, "right") - 1
                change = np.bincount(start, minlength=len(hashes) + 1) - np.bincount(start + windows.length[number], minlength=len(hashes) + 1)
                hit = np.cumsum(change)[:-1] > 0
                items = [set() for _ in range(last - first)]
                for r, w in set(zip(row.tolist(), number.tolist())):
                    items[r].update(ids[[i for i in windows.items[w] if i >= 0]])
                earlier = batch.column(columns).slice(first, last - first).to_pylist() if len(batch.columns) > columns else [None] * (last - first)
                found = []
                for own, a, b, old in zip(items, before, before[1:], earlier):
                    bits = hit[a:b]
                    if old:
                        bits = bits | np.unpackbits(np.frombuffer(old["hit_words"], np.uint8), count=b - a).astype(bool)
                        own = own.union(old["item_ids"])
                    n, k = int(b - a), int(bits.sum())
                    found.append({"n_words": n, "n_hit": k, "item_ids": sorted(own), "contaminated": k > 0 and one_in * k >= n, "hit_words": np.packbits(bits).tobytes()})
                kept = [c.slice(first, last - first) for c in batch.columns[:columns]]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(found, REPORT_TYPE)], [*batch.schema.names[:columns], "report"])

    return mark


REPORT_TYPE = pa.struct({"n_words": pa.int64(), "n_hit": pa.int64(), "item_ids": pa.list_(pa.string()), "contaminated": pa.bool_(), "hit_words": pa.binary()})
