"""Finds and removes passages that stand in a text collection more than once.

A passage is a window of so many symbols (words or bytes).  The least hash of
the short grams inside a window depends on its content alone, so equal
windows always meet under it.  Neighbouring windows around the same least gram
form a run.  Exact copies of a run are merged by one hash of all it covers.
Where different runs meet under a gram, their passages are searched for common
windows: words by a suffix automaton of the passages before, bytes by the
sorted suffixes of all of them, aligned at the gram.  So the search is dealt out by gram, only
passages that may repeat travel between tasks, and no task sees more than
those that share a gram.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subweek.llm.automata import earlier_matches
from subweek.llm.spans import BYTE_VALUES, byte_table, least_places, mixed, running, span_hash, text_chunks, words
from subweek.llm.transform import shared_windows
from subweek.sources.storage import fresh_dir

#: Bytes read at a time; hashes take up to a hundred times as much.
CHUNK = 1 << 20
BLANK = bytes([32, *range(9, 14)])
WORD_BYTES = byte_table(BLANK)

#: From UTF-8 bytes and where texts begin: where each symbol begins and ends, and the number of symbols before each text.
Places = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
#: From the runs of passages, sorted, where the least gram stands in each, and their bytes:
#: passage and first symbol of every repeated window, sorted.
Search = Callable[[np.ndarray, np.ndarray, list[bytes], int], tuple[np.ndarray, np.ndarray]]

#: Passages whose suffixes are sorted together, more if more share a gram.
COLLECTION = 2000


def byte_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at = np.arange(len(data) + 1)
    return at[:-1], at[1:], offsets


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return words(data, offsets, WORD_BYTES)


def symbols(data: np.ndarray, begin: np.ndarray, end: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A value for each symbol, and the number of symbols before each text."""
    single = len(begin) == len(data)
    return BYTE_VALUES[data] if single else span_hash(running(BYTE_VALUES[data]), begin, end), before


def words_seen_before(run: np.ndarray, lead: np.ndarray, passages: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of words that start earlier too, by a suffix automaton for each run."""
    row, at = [], []
    cuts = np.flatnonzero(np.diff(run, prepend=run[:1] - 1, append=run[-1:] + 1)).tolist()
    for first, last in zip(cuts, cuts[1:]):
        for k, lengths in enumerate(earlier_matches(p.split() for p in passages[first:last]), first):
            found = [i - window + 1 for i, n in enumerate(lengths) if n >= window]
            row += [k] * len(found)
            at += found
    return np.array(row, np.int64), np.array(at, np.int64)


def bytes_seen_twice(run: np.ndarray, lead: np.ndarray, passages: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of bytes that start elsewhere too, by the sorted suffixes of passages aligned at their least gram."""
    found = [np.zeros((2, 0), np.int64)]
    first = 0
    while first < len(run):
        last = int(np.searchsorted(run, run[min(first + COLLECTION, len(run)) - 1], "right"))
        row, at = shared_windows(passages[first:last], lead[first:last], window)
        found.append(np.stack([row + first, at]))
        first = last
    row, at = np.concatenate(found, axis=1)
    return row, at


def window_runs(values: np.ndarray, before: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Least gram, text, start, number of windows, content hash and symbols before the least gram of every run."""
    if len(values) < window:
        return tuple(np.zeros((6, 0), np.int64))
    sums = running(values)
    at = np.arange(len(values) - gram + 1)
    grams = span_hash(sums, at, at + gram)
    least = least_places(grams, window - gram + 1)
    text = np.repeat(np.arange(len(before) - 1), np.diff(before))[: len(least)]
    inside = np.flatnonzero(np.arange(len(least)) + window <= before[text + 1])
    fresh = np.ones(len(inside), bool)
    fresh[1:] = (least[inside[1:]] != least[inside[:-1]]) | (text[inside[1:]] != text[inside[:-1]])
    first = np.flatnonzero(fresh)
    count = np.diff(np.append(first, len(inside)))
    start = inside[first]
    content = mixed(span_hash(sums, start, start + count - 1 + window) + count.astype(np.uint64))
    return grams[least[start]].view(np.int64), text[start], start - before[text[start]], count, content.view(np.int64), least[start] - start


def same_as_before(*columns: np.ndarray) -> np.ndarray:
    same = np.ones(len(columns[0]), bool)
    same[:1] = False
    for c in columns:
        same[1:] &= c[1:] == c[:-1]
    return same


def verdicts(run, content, doc, start, first_stays: bool, known=None) -> tuple[np.ndarray, np.ndarray]:
    """For each occurrence of ``content`` under ``run``: whether it is a repeat, and whether it speaks for its content.

    ``doc`` and ``start`` order the occurrences.  With ``first_stays`` only
    later ones are repeats, else all that have another.  One occurrence of
    each content speaks for it.  ``known`` marks those that had another elsewhere.
    """
    order = np.lexsort((start, doc, content, run))
    r, c, d, s = run[order], content[order], doc[order], start[order]
    again = same_as_before(r, c)
    twin = same_as_before(r, c, d, s)
    group = np.cumsum(~again) - 1
    others = np.bincount(group, ~twin, group[-1] + 1 if len(group) else 0)[group] > 1
    if known is not None:
        others |= np.bincount(group, known[order], group[-1] + 1 if len(group) else 0)[group] > 0
    first = np.maximum.accumulate(np.where(again, 0, np.arange(len(r))))
    repeat = (d != d[first]) | (s != s[first]) if first_stays else others
    out = np.zeros((2, len(r)), bool)
    out[0, order], out[1, order] = repeat, ~again
    return out[0], out[1]


def whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by ``run``, cut anew so that no run is in two of them."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        run = batch.column("run").to_numpy()
        last = int(np.searchsorted(run, run[-1]))
        if waiting and (last or run[0] != waiting[-1].column("run")[-1].as_py()):
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _codes(docs) -> np.ndarray:
    """A number for each key, in the order of the keys."""
    docs = docs.combine_chunks() if isinstance(docs, pa.ChunkedArray) else docs
    return pc.rank(docs, tiebreaker="dense").to_numpy().astype(np.int64)


def repeated_spans(
    documents: DataFrame, key: str, text: str, places: Places, search: Search, window: int, gram: int, first_stays: bool
) -> DataFrame:
    """For each key an array ``spans`` (``lo``, ``hi``: symbols, end exclusive) of what windows cover that occur elsewhere.

    With ``first_stays`` only windows count that also start earlier, in a
    smaller key or before in the same text.  Keys without such spans are absent.
    """
    source = documents.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    kind = source.schema["doc"].dataType.simpleString()

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column("text"), CHUNK):
                docs = batch.column("doc").slice(first, last - first)
                run, row, start, count, content, lead = window_runs(*symbols(data, *places(data, offsets)), window, gram)
                repeat, speaks = verdicts(run, content, _codes(docs)[row], start, first_stays)
                # Copies inside the chunk are settled here, so that a common passage sends few rows.
                silent = repeat & ~speaks
                joined = same_as_before(row, silent) & silent & (start == np.roll(start + count, 1))
                some = (repeat | speaks) & ~joined
                count = np.add.reduceat(count, np.flatnonzero(~joined))[np.cumsum(~joined) - 1] if len(count) else count
                settled = np.where(speaks, run, mixed(run.view(np.uint64) + start.astype(np.uint64)).view(np.int64))
                columns = [settled, start, count, lead.astype(np.int32), content, repeat, speaks]
                yield pa.RecordBatch.from_arrays([docs.take(pa.array(row[some])), *(pa.array(c[some]) for c in columns)], RUN_COLUMNS)

    def judge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches):
            run, start, content, gone, speaks = (table.column(c).to_numpy() for c in ("run", "start", "content", "gone", "speaks"))
            gone, ask, at = gone.copy(), np.zeros(len(run), bool), np.flatnonzero(speaks)
            repeat, speaker = verdicts(run[at], content[at], _codes(table.column("doc"))[at], start[at], first_stays, gone[at])
            gone[at] |= repeat
            _, which = np.unique(run[at], return_inverse=True)
            ask[at] = speaker & (np.bincount(which, speaker)[which] > 1)
            some = pa.array(gone | ask)
            out = table.select(["doc", "run", "start", "count", "lead"]).append_column("gone", pa.array(gone)).append_column("ask", pa.array(ask))
            yield from out.filter(some).to_batches()

    found = source.mapInArrow(list_runs, f"doc {kind}, run long, start long, count long, lead int, content long, gone boolean, speaks boolean")
    judged = found.repartition("run").sortWithinPartitions("run").mapInArrow(
        judge_runs, f"doc {kind}, run long, start long, count long, lead int, gone boolean, ask boolean"
    )
    folder = fresh_dir(documents.sparkSession, "runs")
    judged.write.parquet(folder)
    judged = documents.sparkSession.read.parquet(folder)
    asked = judged.where("ask").groupBy("doc").agg(F.collect_list(F.struct("run", "start", "count", "lead")).alias("asked"))

    def list_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column("text"), CHUNK):
                begin, end, before = places(data, offsets)
                asked = batch.column("asked").slice(first, last - first)
                row = pc.list_parent_indices(asked).to_numpy()
                run, start, count, lead = (pc.struct_field(asked.flatten(), k).to_numpy() for k in range(4))
                at = before[row] + start
                low, high = begin[at], end[at + count + window - 2]
                ends = np.cumsum(high - low)
                inside = np.arange(ends[-1] if len(ends) else 0) + np.repeat(low - (ends - (high - low)), high - low)
                where = pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32))
                passages = pa.Array.from_buffers(pa.binary(), len(run), [None, where, pa.py_buffer(data[inside])])
                docs = batch.column("doc").slice(first, last - first).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([docs, *map(pa.array, (run, start, lead)), passages], ["doc", "run", "start", "lead", "passage"])

    def judge_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches):
            run, start, doc = table.column("run").to_numpy(), table.column("start").to_numpy(), _codes(table.column("doc"))
            order = np.lexsort((start, doc, run))
            order = order[~same_as_before(run[order], doc[order], start[order])]
            passages = table.column("passage").take(pa.array(order)).to_pylist()
            row, at = search(run[order], table.column("lead").to_numpy()[order], passages, window)
            fresh = np.ones(len(row), bool)
            fresh[1:] = (row[1:] != row[:-1]) | (np.diff(at) > 1)
            low = np.flatnonzero(fresh)
            high = np.append(low[1:], len(row))[: len(low)] - 1
            row = order[row]
            docs = table.column("doc").combine_chunks().take(pa.array(row[low]))
            spans = (start[row[low]] + at[low], start[row[low]] + at[high] + window)
            yield pa.RecordBatch.from_arrays([docs, *map(pa.array, spans)], ["doc", "lo", "hi"])

    close = source.join(asked, "doc").select("doc", "text", "asked").mapInArrow(
        list_passages, f"doc {kind}, run long, start long, lead int, passage binary"
    )
    partly = close.repartition("run").sortWithinPartitions("run").mapInArrow(judge_passages, f"doc {kind}, lo long, hi long")
    wholly = judged.where("gone").select("doc", F.col("start").alias("lo"), (F.col("start") + F.col("count") - 1 + window).alias("hi"))
    return partly.union(wholly).groupBy(F.col("doc").alias(key)).agg(F.collect_list(F.struct("lo", "hi")).alias("spans"))


RUN_COLUMNS = ["doc", "run", "start", "count", "lead", "content", "gone", "speaks"]


def covered(size: int, spans) -> np.ndarray:
    """Which of ``size`` symbols the spans cover."""
    change = np.zeros(size + 1, np.int64)
    for lo, hi in spans or ():
        change[lo] += 1
        change[min(hi, size)] -= 1
    return np.cumsum(change[:-1]) > 0


def _without(documents: DataFrame, spans: DataFrame, key: str, text: str, cut: Callable, kind: str) -> DataFrame:
    """Joins the spans to their texts and applies ``cut`` to each text's bytes and spans."""
    source = documents.select(F.col(key).alias("doc"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    joined = source.join(spans.withColumnRenamed(key, "doc"), "doc", "left").select("doc", "text", "spans")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column("text"), CHUNK):
                raw, cuts = data.tobytes(), offsets.tolist()
                spans = [[(s["lo"], s["hi"]) for s in own or ()] for own in batch.column("spans").slice(first, last - first).to_pylist()]
                rows = [cut(raw[a:b], own) for a, b, own in zip(cuts, cuts[1:], spans)]
                made = [pa.array(list(c)) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([batch.column("doc").slice(first, last - first), *made], ["doc", "n_symbols", "n_removed", "n_spans", "kept"])

    out = joined.mapInArrow(apply, f"doc {source.schema['doc'].dataType.simpleString()}, n_symbols long, n_removed long, n_spans long, kept {kind}")
    return out.withColumnRenamed("doc", key)


def without_repeated_words(documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = 20, gram: int = 6) -> DataFrame:
    """The texts without passages of ``window`` words or more that occur earlier.

    Words stand between ASCII white space.  A word goes if it is covered by a
    window that also starts earlier: in a document with a smaller key, or
    before in the same one.  Returns the key, ``n_symbols`` (words),
    ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the remaining words
    joined by single spaces.

    Null and empty texts have no words.  Keys should be unique; rows that
    repeat key and text count as one document.  Rows without a key are kept
    whole.  Other columns are ignored.
    """

    def cut(raw: bytes, spans: list) -> tuple:
        own = raw.split()
        gone = covered(len(own), spans)
        kept = [w for w, g in zip(own, gone.tolist()) if not g] if spans else own
        return len(own), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum()) if spans else 0, b" ".join(kept).decode()

    spans = repeated_spans(documents, key, text, word_places, words_seen_before, window, gram, first_stays=True)
    return _without(documents, spans, key, text, cut, "string")


def without_repeated_bytes(documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = 200, gram: int = 64) -> DataFrame:
    """The texts, as UTF-8 bytes, without any string of ``window`` bytes that also starts anywhere else.

    Every occurrence goes, the first one too.  Returns the key, ``n_symbols``
    (bytes), ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the
    remaining bytes, which may break a character at a cut.

    Null and empty texts have no bytes.  Keys should be unique; rows that
    repeat key and text count as one document.  Rows without a key are kept
    whole.  Other columns are ignored.
    """

    def cut(raw: bytes, spans: list) -> tuple:
        gone = covered(len(raw), spans)
        kept = np.frombuffer(raw, np.uint8)[~gone].tobytes() if spans else raw
        return len(raw), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum()) if spans else 0, kept

    spans = repeated_spans(documents, key, text, byte_places, bytes_seen_twice, window, gram, first_stays=False)
    return _without(documents, spans, key, text, cut, "binary")
