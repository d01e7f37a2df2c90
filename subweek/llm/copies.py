"""Finds exact copies of texts by comparing chunk recipes, with Spark's own functions.

Texts are cut where their content says so: after the first sentence end past
a least length.  Equal texts have equal chunks, and edited ones share those
away from the edit.  A chunk is named by its hash, once all chunks were
compared and no other chunk has that hash.  A text's recipe, the ordered list
of these names, then stands for it: texts are cut where they lie, each
distinct chunk moves once, and only recipes are grouped and joined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subweek.sources.storage import checkpointed

#: Least number of characters before a chunk may end, and the most it may have.
SHORTEST, LONGEST = 512, 8192
#: Parts that the copies of one text are counted in before they are put together.
PARTS = 1024
#: Most hashes with several chunks that the session may hold.
FEW = 10_000


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def chunks(text: Column) -> Column:
    """The text in pieces that end with a sentence where they can."""
    pattern = rf"(?s).{{{SHORTEST},{LONGEST - 2}}}?[.!?]\x20|.{{1,{LONGEST}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def shared_hashes(texts: DataFrame, name: Callable[[Column], Column]) -> DataFrame:
    """Every ``hash`` that two or more different chunks of the column ``text`` have."""
    pieces = texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
    distinct = pieces.select(name(F.col("chunk")).alias("hash"), "chunk").distinct()
    return distinct.groupBy("hash").count().where("count > 1").select("hash")


def exact_copies(
    documents: DataFrame, key: str = "doc_id", text: str = "text", name: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """Which document stays of each group of equal texts.

    Texts are equal when they are so after every run of ASCII white space
    became one space; null and empty texts are equal.  Returns for each row
    its key, ``keep_id`` (the smallest key of its group), ``group_size``,
    ``kept`` (true for one row of each group) and ``text_sha256`` of the
    normalised text.

    A null key comes after all others; of rows that repeat the smallest key
    one stays.  Other columns are ignored.  ``name`` gives a chunk's 64-bit hash.
    """
    texts = documents.select(F.col(key).alias("key"), normalised(F.col(text)).alias("text"))
    unclear = [r["hash"] for r in shared_hashes(texts, name).limit(FEW + 1).collect()]
    # Chunks that their hash does not tell apart go into the recipe word for word: all of them if they are many.
    if len(unclear) > FEW:
        verbatim = F.col("chunks")
    else:
        verbatim = F.filter("chunks", lambda c: name(c).isin(unclear)) if unclear else F.array().cast("array<string>")
    recipes = checkpointed(
        texts.withColumn("chunks", chunks(F.col("text"))).select(
            "key", F.transform("chunks", lambda c: name(c)).alias("recipe"), verbatim.alias("verbatim"),
            F.sha2("text", 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row"),
        )
    ).withColumn("part", F.col("row") % PARTS)
    same = ["recipe", "verbatim"]
    parts = recipes.groupBy(*same, "part").agg(
        F.min("key").alias("keep_id"), F.coalesce(F.min_by("row", "key"), F.min("row")).alias("keep_row"), F.count("*").alias("size")
    )
    groups = parts.groupBy(*same).agg(
        F.min("keep_id").alias("keep_id"), F.coalesce(F.min_by("keep_row", "keep_id"), F.min("keep_row")).alias("keep_row"), F.sum("size").alias("group_size")
    )
    known = parts.select(*same, "part").join(groups, same)
    return recipes.join(known, [*same, "part"]).select(
        F.col("key").alias(key), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )
