"""Groups near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are cut into blocks of bits.  Two that differ in few bits agree
on most blocks (pigeonhole), so those that share enough blocks are joined and
then compared bit by bit.  Everything after the fingerprints works on one row
per distinct fingerprint, so exact copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subweek.llm.components import connected
from subweek.llm.spans import text_chunks
from subweek.sources.storage import checkpointed

SHINGLE = 3
MAX_DISTANCE = 3
SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a UTF-8 text's word shingles, ASCII letters lower-cased."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], ">u8")
    else:
        line = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - shingle + 1]
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts.tolist(), ends[shingle - 1 :].tolist())], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    return int.from_bytes(np.packbits(2 * bits.sum(0, dtype=np.int32) > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    source = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column("text")):
                raw, cuts = data.tobytes(), offsets.tolist()
                found = pa.array([fingerprint(raw[a:b], shingle) for a, b in zip(cuts, cuts[1:])], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(first, last - first), found], ["key", "bits"])

    return source.mapInArrow(hashed, f"key {source.schema['key'].dataType.simpleString()}, bits long")


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE, blocks: int = 6, crowd: int = 1000) -> DataFrame:
    """Links ``a``, ``b`` that tie every pair of fingerprints ``bits`` at most ``max_distance`` apart.

    Two such fingerprints agree on ``blocks - max_distance`` blocks at least,
    so each fingerprint is filed under every choice of that many blocks.
    Those under one key are compared in pairs, except where more than
    ``crowd`` share it (thousands of edited copies of one text): there each
    is filed under all bit strings within reach of half the distance, and all
    that meet at one are tied to a single member.  That ties the same
    fingerprints together with a number of rows in proportion to theirs.
    """
    edges = [64 * k // blocks for k in range(blocks + 1)]
    ones = [((1 << edges[k + 1]) - 1) ^ ((1 << edges[k]) - 1) for k in range(blocks)]
    masks = [_signed(sum(some)) for some in combinations(ones, blocks - max_distance)]
    keys = F.explode(F.array(*[F.struct(F.lit(n).alias("choice"), F.col("bits").bitwiseAND(F.lit(m)).alias("part")) for n, m in enumerate(masks)]))
    filed = distinct.select("bits", keys.alias("key")).select("bits", "key.choice", "key.part")
    sizes = filed.groupBy("choice", "part").agg(F.count("*").alias("size")).where("size > 1")
    filed = checkpointed(filed.join(sizes, ["choice", "part"]))
    few, many = filed.where(F.col("size") <= crowd), filed.where(F.col("size") > crowd)
    close = F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits"))) <= max_distance
    same = (F.col("x.choice") == F.col("y.choice")) & (F.col("x.part") == F.col("y.part"))
    pairs = few.alias("x").join(few.alias("y"), same & (F.col("x.bits") < F.col("y.bits")) & close)
    links = pairs.select(F.col("x.bits").alias("a"), F.col("y.bits").alias("b"))
    if many.isEmpty():
        return links.distinct()
    # Any two at distance d have a string between them, d // 2 from one and the rest from the other.
    far, near = (max_distance + 1) // 2, max_distance // 2
    flips = [
        (n, _signed(sum(1 << b for b in some)), size <= near)
        for n, m in enumerate(masks)
        for size in range(far + 1)
        for some in combinations([b for b in range(64) if not m >> b & 1], size)
    ]
    reach = distinct.sparkSession.createDataFrame(flips, "choice int, flip long, near boolean")
    met = many.join(F.broadcast(reach), "choice").select(
        F.col("bits").bitwiseXOR(F.col("flip")).alias("middle"), "bits", "near"
    )
    hubs = met.where("near").groupBy("middle").agg(F.min("bits").alias("hub"))
    tied = met.join(hubs, "middle").where("bits <> hub").select(F.col("bits").alias("a"), F.col("hub").alias("b"))
    return links.union(tied).distinct()


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_duplicate_groups(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle: int = SHINGLE,
    max_distance: int = MAX_DISTANCE,
    blocks: int = 6,
    crowd: int = 1000,
) -> DataFrame:
    """Each document's ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; the component is named by the smallest key that
    such links reach.  A text of fewer than ``shingle`` words is one shingle.
    Null, empty and blank texts have fingerprint zero and are linked like any
    other.  Repeated keys give repeated rows; other columns are ignored.
    """
    prints = checkpointed(fingerprints(documents, key, text, shingle))
    first = prints.groupBy("bits").agg(F.min("key").alias("first"))
    groups = connected(fingerprint_links(first.select("bits"), max_distance, blocks, crowd))
    named = first.join(groups, first.bits == groups.node, "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    names = named.groupBy("root").agg(F.min("first").alias("component_id"))
    of = named.join(names, "root").select("bits", "component_id")
    return prints.join(of, "bits").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
