"""Packs tokenised documents into sequences of power-of-two length.

Each document's tokens are cut by the binary digits of their number: as many
pieces of the longest length as fit, then one piece for each binary digit of
the rest.  Every piece is a sequence of its own, so no sequence crosses
documents and none needs padding.  Pieces of equal length are stored together
in a bucket, and training takes each batch from one bucket.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subweek.llm.spans import text_chunks
from subweek.sources import storage

END_OF_DOCUMENT = 1
LONGEST = 2048

#: How the vocabulary splits a text before it merges bytes.
PIECES = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: Strings with an id of their own.
SPECIAL = {"<|endoftext|>": 50256}
#: Much white space before something else.  All but its last character is one piece, which the pattern
#: above finds by going back from the end, on a stack too small for a million characters.
LONG_SPACE = re.compile(rf"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{{100000,}}+(?!{'|'.join(map(re.escape, SPECIAL))}|\Z)")


def encoder(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level BPE from lines of a token in base64 and its id."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=tokens, special_tokens=SPECIAL)


def encoded(vocabulary: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text, which may have any amount of white space in a row."""
    cuts = [m.end() - 1 for m in LONG_SPACE.finditer(text)] if len(text) > 100_000 else []
    parts = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
    return np.concatenate([vocabulary.encode_to_numpy(part, allowed_special="all") for part in parts])


def binary_pieces(tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Row number and length of each piece, longest first, for texts of so many tokens."""
    sizes = [longest] + [1 << b for b in range(longest.bit_length() - 2, -1, -1)]
    counts = np.stack([tokens // longest] + [(tokens % longest) // s % 2 for s in sizes[1:]], axis=1)
    rows = np.repeat(np.arange(len(tokens)), counts.sum(1))
    return rows, np.repeat(np.tile(sizes, len(tokens)), counts.ravel())


def pack_documents(
    documents: DataFrame,
    vocabulary_file: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    longest: int = LONGEST,
    end_token: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Sequences of every document: its tokens in pieces of power-of-two length.

    ``vocabulary_file`` is a byte-level BPE as ranks (default:
    ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``), read once by the session
    and sent to the tasks.  Returns one row per piece: the key,
    ``start`` (tokens of the document before it), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens`` (with the end token),
    ``sequence_id`` and ``offset`` (0: each piece fills its sequence).

    A null or empty text is one piece holding the end token.  Repeated rows
    give repeated pieces, in sequences of their own.  Other columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        vocabulary = documents.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_token], "<u4").tobytes()
    source = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(vocabulary.value)
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column("text")):
                raw, cuts = data.tobytes(), offsets.tolist()
                ids = [encoded(known, raw[a:b].decode()).astype("<u4").tobytes() + end for a, b in zip(cuts, cuts[1:])]
                tokens = np.array([len(x) // 4 for x in ids])
                rows, lengths = binary_pieces(tokens, longest)
                ends = np.cumsum(lengths)
                before = np.cumsum(tokens) - tokens
                where = np.concatenate([[0], ends * 4]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("key").take(pa.array(rows + first)),
                        pa.array(ends - lengths - before[rows]),
                        pa.array(lengths),
                        pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(where), pa.py_buffer(b"".join(ids))]),
                        pa.array(tokens[rows]),
                    ],
                    ["key", "start", "length", "ids", "doc_tokens"],
                )

    kind = source.schema["key"].dataType.simpleString()
    cut = source.mapInArrow(pieces, f"key {kind}, start long, length long, ids binary, doc_tokens long")
    return cut.select(
        F.col("key").alias(key), "start", "length", "ids", "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )


def store_buckets(pieces: DataFrame, folder: str, shares: int = 32) -> DataFrame:
    """Store the pieces in ``folder`` with one bucket (a Parquet partition) for each length.

    Most pieces have the longest length, so each bucket is dealt out in
    ``shares`` parts, and Spark splits and joins those to files of even size.
    Returns the stored pieces.
    """
    dealt = pieces.withColumn("share", F.col("sequence_id") % shares).hint("rebalance", F.col("length"), F.col("share")).drop("share")
    # Half the bytes of most ids are zero, which Zstandard packs better than the default.
    dealt.write.partitionBy("length").option("compression", "zstd").parquet(folder)
    return storage.read_partitioned(pieces.sparkSession, folder, pieces.schema, "length")
