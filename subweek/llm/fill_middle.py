"""Rearranges documents for fill-in-the-middle training, and puts them back.

A document is cut at two random word ends into prefix, middle and suffix, and
its middle goes to the end, behind marks.  Documents travel as pieces of many
words, keyed by document and place in the output.  A secondary sort
(repartition by document, sort within partitions by place) lets each task
read its documents as a stream and hold one piece at a time, however long a
document is.  Sorting the same partitions again, by the places that the marks
tell, restores the texts without another shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subweek.llm.spans import byte_table, text_chunks, words

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The order of the parts in each form.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Where each part stands in the text.
PLACES = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
SEED = 42
#: Percentage of documents that are rearranged, and of these with the suffix first.
REARRANGED, SUFFIX_FIRST = 50, 80
#: Words in a piece.
PIECE = 1024

FACTS = "n long, form string, prefix_chars long, middle_chars long"
#: A document is named by ``deal``, which also places it, and ``row``.
DOCUMENT = ["deal", "row"]

_INSIDE = byte_table(b" \t\n\x0b\x0c\r")



def cut(key, text: bytes, ends: np.ndarray, seed: int, piece: int) -> tuple[tuple, list[bytes]]:
    """Facts about a document's rearrangement, and the pieces of the result in order.

    ``ends`` tells where each word ends.  White space belongs to the word
    after it; at the end of a text it is a word of its own.
    """
    cuts = [0, *ends.tolist()]
    if cuts[-1] < len(text):
        cuts.append(len(text))
    n = len(cuts) - 1

    def part(first: int, last: int) -> list[bytes]:
        return [text[cuts[k] : cuts[min(k + piece, last)]] for k in range(first, last, piece)]

    drawn = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    first, second, whether, which = (int(drawn[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or whether % 100 >= REARRANGED or any(mark in text for mark in PLACES):
        return (n, "plain", None, None), part(0, n)
    a, b = sorted((first % (n + 1), second % (n + 1)))
    form = "spm" if which % 100 < SUFFIX_FIRST else "psm"
    bounds = {PREFIX: (0, a), MIDDLE: (a, b), SUFFIX: (b, n)}
    sizes = (len(text[x:y].decode()) for x, y in ((0, cuts[a]), (cuts[a], cuts[b])))
    return (n, form, *sizes), [p for mark in FORMS[form] for p in (mark, *part(*bounds[mark]))]


def rearranged(
    documents: DataFrame, key: str = "doc_id", text: str = "text", seed: int = SEED, piece: int = PIECE, tasks: int | None = None
) -> DataFrame:
    """The pieces of every rearranged document, sorted by document and ``place``.

    A document's rows stand together: first one at place 0 with its key and
    facts, then its pieces (``data``, UTF-8) in output order.  The facts are
    ``n`` (words), ``form`` (``plain``, ``psm`` or ``spm``), and the
    characters of its prefix and middle (null in plain form).

    Null and empty texts, and texts that contain a mark, stay plain.  The cuts
    and the form depend on the key and ``seed`` alone; a null key counts as an
    empty one.  Repeated rows are documents of their own.  Other columns are
    ignored.  ``tasks`` fixes the number of partitions.
    """
    source = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).select(
        "key", "text", F.xxhash64("key", "text").alias("deal"), F.monotonically_increasing_id().alias("row")
    )
    schema = f"deal long, row long, place int, data binary, key {source.schema['key'].dataType.simpleString()}, {FACTS}"

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, names = batch.column("key").to_pylist(), [batch.column(c).to_pylist() for c in DOCUMENT]
            for first, last, data, offsets in text_chunks(batch.column("text")):
                raw, where = data.tobytes(), offsets.tolist()
                _, ends, before = words(data, offsets, _INSIDE)
                owner, place, out, facts = [], [], [], []
                for k in range(last - first):
                    a, b = where[k], where[k + 1]
                    about, parts = cut(keys[first + k], raw[a:b], ends[before[k] : before[k + 1]] - a, seed, piece)
                    facts += [about] + [(None,) * 4] * len(parts)
                    owner += [first + k] * (len(parts) + 1)
                    place += range(len(parts) + 1)
                    out += [None, *parts]
                who = pa.array(owner)
                named = pa.array([x if p == 0 else None for x, p in zip(owner, place)], pa.int64())
                yield from _batches(
                    [*(pa.array(c, pa.int64()).take(who) for c in names), pa.array(place, pa.int32()), pa.array(out, pa.binary()),
                     batch.column("key").take(named), *map(pa.array, zip(*facts), (pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                    [*DOCUMENT, "place", "data", "key", "n", "form", "prefix_chars", "middle_chars"],
                )

    cut_up = source.mapInArrow(pieces, schema)
    dealt = cut_up.repartition(tasks, "deal") if tasks else cut_up.repartition("deal")
    return dealt.sortWithinPartitions(*DOCUMENT, "place")


def _batches(columns: list[pa.Array], names: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows in batches of a few thousand, so that long pieces don't pile up."""
    whole = pa.RecordBatch.from_arrays(columns, names)
    for first in range(0, whole.num_rows, 2000):
        yield whole.slice(first, 2000)


def restored(pieces: DataFrame) -> DataFrame:
    """The pieces of :func:`rearranged` in the order of the original texts.

    Only the form and the marks tell where a piece belongs.  The row with a
    document's facts now comes after its pieces and has ``output_sha256``,
    the digest of the rearranged text.
    """

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, form, part, facts = hashlib.sha256(), None, 0, None

        def closed() -> pa.RecordBatch:
            ends = {"part": pa.array([len(PLACES)], pa.int32()), "output_sha256": pa.array([digest.hexdigest()])}
            return pa.RecordBatch.from_arrays([ends.get(n, c) for n, c in zip(names, [*facts.columns, None, None])], names)

        for batch in batches:
            names = [*batch.schema.names, "part", "output_sha256"]
            parts, keep, done = [], [], []
            for k, (place, data, kind) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("place", "data", "form")))):
                if place == 0:
                    if facts is not None:
                        done.append(closed())
                    digest, form, part, facts = hashlib.sha256(), kind, 0, batch.slice(k, 1)
                    continue
                digest.update(data)
                if form != "plain" and data in PLACES:
                    part = PLACES[data]
                else:
                    keep.append(k)
                    parts.append(part)
            rows = batch.take(pa.array(keep, pa.int64()))
            done.append(pa.RecordBatch.from_arrays([*rows.columns, pa.array(parts, pa.int32()), pa.nulls(len(parts), pa.string())], names))
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0] if sum(b.num_rows for b in done) else done[-1]
        if facts is not None:
            yield closed()

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields)
    found = pieces.mapInArrow(placed, f"{kinds}, part int, output_sha256 string")
    return found.sortWithinPartitions(*DOCUMENT, "part", "place")


def digests(documents: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """Facts about each document's rearrangement, with digests of the result and of the restored text.

    Columns: the key, ``n`` (words), ``form``, ``prefix_chars``,
    ``middle_chars``, ``output_sha256`` and ``restored_sha256``.  Options and
    odd cases as in :func:`rearranged`.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = hashlib.sha256()
        for batch in batches:
            last, found = [], []
            for k, (part, data) in enumerate(zip(batch.column("part").to_pylist(), batch.column("data").to_pylist())):
                if part < len(PLACES):
                    digest.update(data)
                else:
                    last.append(k)
                    found.append(digest.hexdigest())
                    digest = hashlib.sha256()
            rows = batch.take(pa.array(last, pa.int64())).select(columns)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, pa.string())], [*columns, "restored_sha256"])

    pieces = restored(rearranged(documents, key, **options))
    columns = ["key", "n", "form", "prefix_chars", "middle_chars", "output_sha256"]
    kinds = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in columns)
    return pieces.mapInArrow(summed, f"{kinds}, restored_sha256 string").withColumnRenamed("key", key)
