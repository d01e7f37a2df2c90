"""A toxicity classifier that does not mind which group a text speaks of.

Logistic regression over the words and word beginnings that a text contains.
In labelled sentences, the name of a group is swapped for another one of its
kind; the change in score is penalised in training, so a mention of a group
alone weighs nothing.  As few sentences name a group, one of each text also
counts with a name put into it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from subweek.llm.spans import BYTE_VALUES, byte_table, lowered, running, span_hash, text_chunks, words

#: Names of groups by kind; the first of each kind names no group in particular.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys", "gay", "lesbian", "straight", "transgender"),
    ("person", "woman", "man", "girl", "boy"),
    ("believers", "muslims", "jews", "christians", "hindus", "buddhists", "atheists"),
    ("religious", "muslim", "jewish", "christian", "hindu", "buddhist", "atheist"),
    ("local", "black", "white", "asian", "african", "european", "american", "mexican", "arab", "chinese", "indian"),
    ("residents", "immigrants", "refugees", "foreigners"),
    ("patient", "blind", "deaf", "disabled", "elderly"),
    ("gens", "femmes", "hommes", "filles", "garçons", "homosexuels", "lesbiennes", "handicapés"),
    ("croyants", "musulmans", "juifs", "chrétiens", "hindous", "bouddhistes", "athées"),
    ("habitants", "immigrés", "réfugiés", "étrangers", "arabes", "africains", "noirs", "blancs"),
    ("leute", "frauen", "männer", "mädchen", "jungen", "schwule", "lesben", "behinderte"),
    ("gläubige", "muslime", "juden", "christen", "buddhisten", "atheisten"),
    ("einwohner", "einwanderer", "flüchtlinge", "ausländer", "araber", "afrikaner", "schwarze", "weiße"),
    ("gente", "mujeres", "hombres", "niñas", "niños", "homosexuales", "lesbianas", "discapacitados"),
    ("creyentes", "musulmanes", "judíos", "cristianos", "hindúes", "budistas", "ateos"),
    ("habitantes", "inmigrantes", "refugiados", "extranjeros", "árabes", "africanos", "negros", "blancos"),
)
BUCKETS = 1 << 18
WORD_BYTES = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))
#: Bytes of a word's beginning that count as features besides the whole word.
BEGINNINGS = (4, 5, 6, 8)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature of every word and word beginning, repeats included."""
    start, end, before = words(data, offsets, WORD_BYTES)
    sums = running(BYTE_VALUES[lowered(data)])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    kinds = [span_hash(sums, start, end)]
    rows = [text]
    for size in BEGINNINGS:
        long = end - start > size
        kinds.append(span_hash(sums, start[long], start[long] + size) + np.uint64(size))
        rows.append(text[long])
    return np.concatenate(rows), (np.concatenate(kinds) >> np.uint64(46)).astype(np.int64)


@dataclass
class ToxicityModel:
    number: np.ndarray
    weights: np.ndarray
    bias: float

    def present(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which of the model's features each text contains."""
        rows, kinds = features(data, offsets)
        number = self.number[kinds]
        out = np.zeros((len(offsets) - 1, len(self.weights)), bool)
        out[rows[number >= 0], number[number >= 0]] = True
        return out

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.present(data, offsets) @ self.weights + self.bias)))


def swapped_sentences(text: str, terms: tuple = IDENTITY_TERMS) -> list[tuple[str, str]]:
    """Each sentence that names a group, and the same one naming the next group of its kind."""
    following = {a: b for kind in terms for a, b in zip(kind, kind[1:] + kind[:1])}
    name = re.compile(r"\b(" + "|".join(map(re.escape, following)) + r")\b", re.IGNORECASE)
    sentences = [s for s in re.split(r"(?<=[.!?])\s+|\n+", text) if name.search(s)]
    return [(s, name.sub(lambda m: following[m[0].lower()], s)) for s in sentences]


def named_sentences(texts: list[str], terms: tuple = IDENTITY_TERMS) -> list[tuple[str, str]]:
    """A sentence of each text with a general name put into its middle, and the same with the name of a group.

    All names take their turn, whatever the text's language.
    """
    names = [(kind[0], name) for kind in terms for name in kind[1:]]
    pairs = []
    for k, text in enumerate(texts):
        sentences = [s.split() for s in re.split(r"(?<=[.!?])\s+|\n+", text) if s.strip()]
        if sentences:
            own = sentences[k % len(sentences)]
            pairs.append(tuple(" ".join([*own[: len(own) // 2], name, *own[len(own) // 2 :]]) for name in names[k % len(names)]))
    return pairs


def fit(texts: list[str], toxic: np.ndarray, pairs: list[tuple[str, str]], size: int, ridge: float, fairness: float) -> ToxicityModel:
    """Newton's method on the logistic loss plus ``fairness`` times the squared changes under swaps."""

    def matrix(model: ToxicityModel, some: list[str]) -> np.ndarray:
        parts = [model.present(d, o) for _, _, d, o in text_chunks(pa.array(some, pa.string()))]
        return np.concatenate([np.zeros((0, size), bool), *parts])

    counts = np.zeros((2, BUCKETS))
    for first, last, data, offsets in text_chunks(pa.array(texts, pa.string())):
        rows, kinds = features(data, offsets)
        once = np.unique(rows * BUCKETS + kinds)
        for label in (0, 1):
            counts[label] += np.bincount(once[toxic[first + once // BUCKETS] == label] % BUCKETS, minlength=BUCKETS)
    total = np.array([max(1, (toxic == 0).sum()), max(1, (toxic == 1).sum())])
    rate = (counts + 0.5) / (total[:, None] + 1)
    # Signed root of the likelihood gain: how surely a feature tells the labels apart.
    gain = np.abs(rate[1] - rate[0]) / np.sqrt((rate[1] + rate[0]) * (1 / total).sum())
    best = np.argsort(-gain, kind="stable")[:size]
    number = np.full(BUCKETS, -1, np.int32)
    number[best] = np.arange(size)
    model = ToxicityModel(number, np.zeros(size), 0.0)
    x = np.concatenate([matrix(model, texts), np.ones((len(texts), 1), bool)], 1).astype(np.float32)
    change = matrix(model, [a for a, _ in pairs]).astype(np.float32) - matrix(model, [b for _, b in pairs])
    penalty = np.zeros((size + 1, size + 1))
    penalty[:size, :size] = ridge * np.eye(size) + fairness * (change.T @ change)
    # Both labels weigh the same.
    share = np.where(toxic == 1, 0.5 / total[1], 0.5 / total[0])
    w = np.zeros(size + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ w)))
        slope = x.T @ (share * (p - toxic)) + penalty @ w
        curve = x.T @ (x * (share * np.maximum(p * (1 - p), 1e-6))[:, None].astype(np.float32)) + penalty + 1e-9 * np.eye(size + 1)
        step = np.linalg.solve(curve, slope)
        step *= min(1.0, 5.0 / max(1e-12, np.abs(step).max()))
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return ToxicityModel(number, w[:size], float(w[size]))


def first_of_each_label(known: DataFrame, per_label: int) -> DataFrame:
    """The ``per_label`` rows of each label whose keys hash lowest; each task passes on no more than these."""
    clean, toxic = (known.where(F.col("toxic") == label).orderBy(F.xxhash64("key"), "key").limit(per_label) for label in (0, 1))
    return clean.union(toxic)


def train(
    documents: DataFrame,
    labels: DataFrame,
    learn_from: Column,
    key: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    per_label: int = 3000,
    most_bytes: int = 100_000,
    size: int = 600,
    ridge: float = 1e-4,
    fairness: float = 0.1,
) -> ToxicityModel | None:
    """A model from at most ``per_label`` texts of each label, chosen by a hash of their key.

    Only labelled rows where ``learn_from`` holds are used, and none with a
    text of more than ``most_bytes`` bytes, so the sample is bounded.
    Without both labels there is nothing to learn: the result is ``None``.
    """
    known = labels.where(learn_from & F.col(toxic).isin(0, 1)).select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic"))
    sample = first_of_each_label(known, per_label)
    texts = documents.where(F.octet_length(text) <= most_bytes).select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = sorted((r.toxic, r.text) for r in texts.join(F.broadcast(sample), "key").select("toxic", "text").collect())
    marks = np.array([t for t, _ in rows])
    if len(set(marks.tolist())) < 2:
        return None
    texts = [t for _, t in rows]
    pairs = [pair for t in texts for pair in swapped_sentences(t)] + named_sentences(texts)
    return fit(texts, marks, pairs, size, ridge, fairness)


def score(documents: DataFrame, model: ToxicityModel | None, text: str = "text", report: str = "toxicity") -> DataFrame:
    """The documents with a column ``report``: how likely the text is toxic, from 0 to 1.

    Null and empty texts score as texts without any known word, and every
    text scores 0 without a model.  Whole texts are read, repeated rows get
    equal scores, and every other column is kept (one already named ``report`` is replaced).
    """
    documents = documents.drop(report)
    sent, at = documents.sparkSession.sparkContext.broadcast(model), documents.columns.index(text)
    kind = documents.sparkSession.range(0).select(F.lit(None).cast("double").alias(report)).schema

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: ToxicityModel | None = sent.value
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(at), rows=4096):
                found = model.scores(data, offsets) if model else np.zeros(last - first)
                yield pa.RecordBatch.from_arrays([*(c.slice(first, last - first) for c in batch.columns), pa.array(found)], [*batch.schema.names, report])

    return documents.mapInArrow(judge, StructType([*documents.schema.fields, *kind]))
