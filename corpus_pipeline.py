"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the
folder of the input tables.  All but the last return documents with the same
columns; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subweek.llm import contamination, language, packing, secrets, simhash
from subweek.sources.storage import fresh_dir


def _unused(documents: DataFrame, name: str) -> str:
    taken = {c.lower() for c in documents.columns}
    while name in taken:
        name += "_"
    return name


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a recognisable language: null and empty texts and those without a letter.

    This also holds if no document tells its language, so that there is no model.
    """
    model = language.train(docs, F.lit(True))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = _unused(docs, "language")
    return language.identify(docs, model, report=found).where(F.col(found)["score"] > 0).drop(found)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, the one with the smallest id.

    Documents without an id stay; rows that repeat both id and text count as one.
    """
    groups = simhash.near_duplicate_groups(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which a twentieth or more stands in the benchmark."""
    found = _unused(docs, "contamination")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return contamination.find_contamination(docs, benchmark, report=found).where(~F.col(found)["contaminated"]).drop(found)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps every document and masks the secrets in its text; ``n_chars`` follows the text."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts the documents' tokens into sequences of power-of-two length; ``packing.store_buckets`` stores equal lengths together."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("secret masking", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed sequences of the folder's documents; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        stored = fresh_dir(spark, stage.__name__)
        stage(spark, docs, folder).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return STAGES[-1][1](spark, docs, folder)
