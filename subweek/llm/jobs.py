"""Jobs that run the text operators over whole tables and report their results.

Each takes a session and the folder that holds the Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subweek.llm import centroids, contamination, copies, fill_middle, language, packing, repeats, secrets, simhash, sketches, toxicity, webpages
from subweek.sources.storage import checkpointed, fresh_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and whether that is too much."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_contamination(documents, _table(spark, folder, "benchmark"))
    return found.select("doc_id", "contamination.*").select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document's tokens lies in the packed sequences."""
    pieces = packing.store_buckets(packing.pack_documents(_table(spark, folder, "documents")), fresh_dir(spark, "sequences"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in each document, known forms counted by kind."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["rank"] < len(secrets.KNOWN))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secrets.spans_text(known), 256).alias("base_sha256"),
        secrets.spans_text(F.col("secrets")).alias("spans"),
    )


def next_keys(table: DataFrame, key: str) -> DataFrame:
    """Each ``key`` with the ``next_key`` in ascending order; the first follows the last.

    Keys are dealt out by range, so each task orders its own and only the
    first key of each range is compared with the others.
    """
    ranges = checkpointed(table.select(key).repartitionByRange(key).withColumn("part", F.spark_partition_id()))
    firsts = ranges.groupBy("part").agg(F.min(key).alias("first"))
    following = firsts.withColumn("following", F.coalesce(F.lead("first").over(Window.orderBy("part")), F.min("first").over(Window.partitionBy())))
    inside = ranges.withColumn("next_key", F.lead(key).over(Window.partitionBy("part").orderBy(key)))
    return inside.join(F.broadcast(following), "part").select(key, F.coalesce("next_key", "following").alias("next_key"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How alike each document's sketch is to that of an edited copy and of the next document.

    The edit replaces the last quarter of a text by the beginning of the next
    one.  Every row gives one row.  Documents without an id come first, those
    that share an id follow each other in an order that their texts decide,
    and rows that repeat id and text have the same next document.
    """
    documents = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Both joins below read the same two columns, so Spark shuffles the texts once.
    documents = documents.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("at"), "text")
    keys = documents.select("at", F.floor(F.length("text") / 4).cast("int").alias("take")).distinct()
    wanted = next_keys(keys, "at").join(keys, "at").select(F.col("at").alias("to"), F.col("next_key").alias("at"), "take")
    heads = documents.join(wanted, "at").select(
        F.col("to").alias("at"), "take", F.substring(F.col("text"), F.lit(1), F.col("take")).alias("head"), sketches.sketch(F.col("text")).alias("next")
    ).dropDuplicates(["at"])
    size = F.length("text")
    edited = documents.join(heads, "at").select(
        "at.doc_id", "text", "next", F.concat(F.substring(F.col("text"), F.lit(1), size - F.col("take")), "head").alias("edited")
    )
    own = edited.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        sketches.sketch(F.col("text")).alias("own"), sketches.sketch(F.col("edited")).alias("changed"), "next",
    )
    return own.select(
        "doc_id", "n_chars", "edited_sha256",
        sketches.written(F.col("own")).alias("fingerprint"),
        sketches.written(F.col("changed")).alias("edited_fingerprint"),
        sketches.resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
        sketches.resemblance(F.col("own"), F.col("next")).alias("near_next"),
    )


def held_out(key: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that models never learn from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, by a model learnt from the labelled ones."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(documents, _table(spark, folder, "labels"), ~held_out())
    return toxicity.score(documents, model, report="score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model learnt from those whose language is known."""
    documents = _table(spark, folder, "documents")
    model = language.train(documents, ~held_out())
    found = language.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    found = webpages.extract(pages, webpages.train(pages), report="text")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def unrepeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier."""
    kept = repeats.without_repeated_words(_table(spark, folder, "documents"))
    return kept.select("doc_id", F.col("n_symbols").alias("n_words"), "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def unrepeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur anywhere else."""
    kept = repeats.without_repeated_bytes(_table(spark, folder, "documents"))
    return kept.select("doc_id", F.col("n_symbols").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with proof that it can be put back."""
    return fill_middle.digests(_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return copies.exact_copies(_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding, with distances to the cluster's centroid."""
    found = centroids.cluster(_table(spark, folder, "embeddings"))
    return found.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
