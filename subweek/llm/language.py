"""Identifies languages with a string kernel.

Two texts are alike if they contain the same short byte strings (the blended
spectrum: every length up to ``LONGEST``, present or not).  A sample of texts
serves as landmarks; a text's likeness to each of them places it in the
Nyström approximation of the kernel's feature space, where ridge regression
separates each language from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from subweek.llm.spans import lowered, text_chunks

#: Byte strings of 1 to this length are compared.
LONGEST = 4
#: Hash buckets for the byte strings.
BUCKETS = 1 << 14
#: Texts in one matrix product.
BATCH = 256
UNKNOWN = "und"


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text a row that tells which byte strings it contains."""
    rows = np.repeat(np.arange(len(offsets) - 1) * BUCKETS, np.diff(offsets))
    found = np.zeros((len(offsets) - 1) * BUCKETS, bool)
    letters = lowered(data).astype(np.uint32)
    code = np.zeros(len(data), np.uint32)
    for length in range(1, LONGEST + 1):
        code = code[: len(data) - length + 1] * np.uint32(257) + letters[length - 1 :] + np.uint32(1)
        inside = rows[: len(code)] == rows[length - 1 :]
        bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(18)
        found[rows[: len(code)][inside] + bucket[inside]] = True
    return found.reshape(-1, BUCKETS)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float32)
    x /= np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))
    return x


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, found: np.ndarray) -> np.ndarray:
        """A row of scores between 0 and 1 that add up to 1 for each text."""
        value = 8 * (_unit(found) @ self.landmarks.T @ self.weights + self.bias)
        value = np.exp(value - value.max(1, keepdims=True))
        return value / value.sum(1, keepdims=True)


def fit(found: np.ndarray, languages: list[str], landmarks: int, ridge: float) -> LanguageModel:
    """Ridge regression, one language against the rest, in the space that the landmarks span."""
    names = sorted(set(languages))
    x = _unit(found)
    marks = x[np.linspace(0, len(x) - 1, min(landmarks, len(x))).astype(int)]
    size, axes = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = size > 1e-4 * size.max()
    whiten = axes[:, keep] / np.sqrt(size[keep])
    z = (x @ marks.T) @ whiten
    target = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    # Every language weighs the same, however many texts it has.
    share = 1.0 / np.array([languages.count(n) for n in languages])
    share /= share.sum()
    middle, level = share @ z, share @ target
    centred = (z - middle) * share[:, None]
    beta = np.linalg.solve(centred.T @ (z - middle) + ridge * np.eye(z.shape[1]), centred.T @ (target - level))
    return LanguageModel(names, marks, (whiten @ beta).astype(np.float32), (level - middle @ beta).astype(np.float32))


def train(
    documents: DataFrame,
    learn_from: Column,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    per_language: int = 600,
    landmarks: int = 300,
    ridge: float = 1e-4,
) -> LanguageModel | None:
    """A model from at most ``per_language`` texts of each language, chosen by a hash of their key.

    Only rows where ``learn_from`` holds and text and language are known are
    used.  Without any there is nothing to learn: the result is ``None``.
    """
    known = documents.where(learn_from & F.col(text).isNotNull() & F.col(language).isNotNull())
    order = Window.partitionBy("language").orderBy("hash", "key")
    names = known.select(F.col(key).alias("key"), F.col(language).cast("string").alias("language"), F.xxhash64(key).alias("hash"))
    # Hashes spread evenly, so a language's lowest ones lie below a share that its count tells: about twice
    # as many as needed are ordered, however many texts the language has.
    counts = names.groupBy("language").agg(F.count("*").alias("texts"))
    place = (F.col("hash").cast("double") + 2.0**63) / 2.0**64
    lowest = names.join(F.broadcast(counts), "language").where(place * F.col("texts") <= 2 * per_language + 50)
    sample = lowest.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).select("key", "language")
    texts = known.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column("text"), rows=BATCH):
                bits = [row.tobytes() for row in np.packbits(presence(data, offsets), axis=1)]
                names = batch.column("language").slice(first, last - first)
                yield pa.RecordBatch.from_arrays([names, pa.array(bits, pa.binary())], ["language", "bits"])

    chosen = texts.join(F.broadcast(sample), "key").select("language", "text")
    rows = sorted((r.language, bytes(r.bits)) for r in chosen.mapInArrow(features, "language string, bits binary").collect())
    if not rows:
        return None
    found = np.unpackbits(np.frombuffer(b"".join(b for _, b in rows), np.uint8).reshape(len(rows), -1), axis=1)
    return fit(found, [name for name, _ in rows], landmarks, ridge)


def identify(documents: DataFrame, model: LanguageModel | None, text: str = "text", report: str = "language") -> DataFrame:
    """The documents with a struct column ``report``: ``lang`` and its ``score`` from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text without a model.  Whole texts are read, repeated rows get equal
    results, and every other column is kept (one already named ``report`` is replaced).
    """
    documents = documents.drop(report)
    sent, at = documents.sparkSession.sparkContext.broadcast(model), documents.columns.index(text)
    kind = documents.sparkSession.range(0).select(F.lit(None).cast("struct<lang:string,score:double>").alias(report)).schema

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel | None = sent.value
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(at), rows=BATCH):
                scores = model.scores(presence(data, offsets)) if model else np.zeros((last - first, 1))
                lettered = np.diff(np.concatenate([[0], np.cumsum((data | 32) - 97 < 26)])[offsets]) > 0
                for k in np.flatnonzero(~lettered):
                    lettered[k] = any(map(str.isalpha, data[offsets[k] : offsets[k + 1]].tobytes().decode()))
                best = np.where(lettered & (model is not None), scores.argmax(1), -1)
                names = np.array([*(model.languages if model else ()), UNKNOWN], object)[best]
                found = pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(best < 0, 0.0, scores.max(1)).astype(float))], ["lang", "score"])
                yield pa.RecordBatch.from_arrays([*(c.slice(first, last - first) for c in batch.columns), found], [*batch.schema.names, report])

    return documents.mapInArrow(label, StructType([*documents.schema.fields, *kind]))
