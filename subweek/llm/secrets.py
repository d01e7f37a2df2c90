"""Finds secrets in texts with Spark's own functions.

Three patterns give the known forms of credentials.  Long unbroken strings
are candidates besides: a window slides over each one, and where its
characters are spread as evenly as in a random key, the whole string is
reported, as a key has less even stretches too.
Character counts follow the window by adding one character and taking one
away, and so does the entropy.  An allow-list names strings that look random
but are none.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Name, pattern, group that holds the secret, and its least length.
KNOWN = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"(AKIA[A-Z0-9]+)", 1, 18),
    ("hex", r"([0-9a-f]{16,})", 1, 16),
)
#: Characters in the sliding window.
WINDOW = 20
#: Name, pattern of candidates, least entropy of a window in bits per character.
CLASSES = (
    ("hex_entropy", rf"(?<![0-9A-Fa-f])[0-9A-Fa-f]{{{WINDOW},}}+", 3.0),
    ("text_entropy", rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}+", 3.7),
)
#: Candidates that are no secrets: numbers, words of one case, identifiers in groups, paths, and samples in manuals.
ALLOWED = (
    r"^[0-9]+$",
    r"^[A-Z]?[a-z]+$",
    r"^[A-Z]+$",
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"^[a-z]*(/[a-z_-]+)+/?$",
    r"^[A-Za-z]+([_-][A-Za-z]+)+$",
    r"(?i)example|sample|placeholder|abcdefghij",
)
SPAN = "struct<start:bigint,rank:int,kind:string,end:bigint>"


def _located(text: Column, pattern: str, group: int) -> Column:
    """Each match as ``gap`` (the text since the last match), ``match`` and ``value``."""
    return F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )


def _walk(parts: Column, spans) -> Column:
    """Spans of all parts; ``spans(part, start)`` gives those of one match."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        at = state["at"] + F.length(part["gap"])
        return F.struct(
            (at + F.coalesce(F.length(part["match"]), F.lit(0))).cast("long").alias("at"),
            F.when(part["match"].isNull(), state["found"]).otherwise(F.concat(state["found"], spans(part, at))).alias("found"),
        )

    return F.aggregate(parts, start, step, lambda state: state["found"])


def _span(start: Column, rank: int, kind: str, end: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.cast("long").alias("end"))


def _nothing() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def known_secrets(text: Column, rank: int) -> Column:
    """Matches of one known form whose secret is long enough."""
    kind, pattern, group, least = KNOWN[rank]

    def spans(part: Column, at: Column) -> Column:
        own = F.array(_span(at, rank, kind, at + F.length(part["match"])))
        return F.when(F.length(part["value"]) >= least, own).otherwise(_nothing())

    return F.when(F.regexp_like(text, F.lit(pattern)), _walk(_located(text, pattern, group), spans)).otherwise(_nothing())


def looks_random(candidate: Column, least: float) -> Column:
    """Whether some window has at least that entropy.

    The time follows the length: characters are split once, and once a window
    has passed the rest is skipped.
    """
    chars = F.split(candidate, "(?!^)(?!$)")
    weight = F.array(*[F.lit(k * math.log2(k) if k else 0.0) for k in range(WINDOW + 2)])

    def windows(once: Column) -> Column:
        chars, symbols = once["chars"], once["symbols"]
        start = F.struct(
            F.lit(0).alias("at"),
            F.transform(symbols, lambda _: F.lit(0)).alias("counts"),
            F.lit(0.0).alias("sum"),
            F.lit(False).alias("high"),
        )

        def step(state: Column, char: Column) -> Column:
            enters = F.array_position(symbols, char).cast("int") - 1
            leaves = F.when(state["at"] >= WINDOW, F.array_position(symbols, F.get(chars, state["at"] - WINDOW)).cast("int") - 1).otherwise(-1)
            more, less = F.get(state["counts"], enters), F.get(state["counts"], leaves)
            change = F.when(enters == leaves, 0.0).otherwise(
                F.get(weight, more + 1) - F.get(weight, more)
                + F.when(leaves < 0, 0.0).otherwise(F.get(weight, less - 1) - F.get(weight, less))
            )
            total = state["sum"] + change
            next_state = F.struct(
                (state["at"] + 1).alias("at"),
                F.transform(state["counts"], lambda n, k: n + (k == enters).cast("int") - (k == leaves).cast("int")).alias("counts"),
                total.alias("sum"),
                ((state["at"] >= WINDOW - 1) & (math.log2(WINDOW) - total / WINDOW >= least)).alias("high"),
            )
            return F.when(state["high"], state).otherwise(next_state)

        return F.aggregate(chars, start, step, lambda s: s["high"])

    # The one-element array lets the characters be split once and used at every step.
    once = F.array(F.struct(chars.alias("chars"), F.array_distinct(chars).alias("symbols")))
    return F.get(F.transform(once, windows), F.lit(0))


def random_strings(text: Column, number: int) -> Column:
    """Spans of one character class that look like random keys."""
    kind, pattern, least = CLASSES[number]
    allowed = "|".join(f"(?:{p})" for p in ALLOWED)

    def spans(part: Column, at: Column) -> Column:
        own = F.array(_span(at, len(KNOWN) + number, kind, at + F.length(part["match"])))
        return F.when(F.regexp_like(part["match"], F.lit(allowed)), _nothing()).when(looks_random(part["match"], least), own).otherwise(_nothing())

    return F.when(F.regexp_like(text, F.lit(pattern)), _walk(_located(text, pattern, 0), spans)).otherwise(_nothing())


def find_secrets(documents: DataFrame, text: str = "text", report: str = "secrets") -> DataFrame:
    """The documents with an array column ``report`` of the secrets in their text.

    Each has ``start`` and ``end`` (code points, end exclusive), ``kind``
    (``assign``, ``access``, ``hex``, ``hex_entropy``, ``text_entropy``) and
    ``rank`` (the place of that kind in this list); they are sorted by start
    and rank and may overlap.  Null and empty texts have none, repeated rows
    have the same ones, and every other column is kept (one already
    named ``report`` is replaced).
    """
    documents = documents.drop(report)
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    found = [known_secrets(whole, k) for k in range(len(KNOWN))] + [random_strings(whole, k) for k in range(len(CLASSES))]
    return documents.withColumn(report, F.array_sort(F.concat(*found)))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(documents: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with every secret in their text replaced by ``mark``; overlapping ones by a single one."""
    found = next(name for name in ("secrets", *(f"secrets_{k}" for k in range(len(documents.columns)))) if name not in documents.columns)
    whole = F.col(text).cast("string")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        clear = F.when(s["start"] >= state["at"], F.concat(F.substring(whole, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int")), F.lit(mark))).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], clear).alias("out"))

    masked = F.aggregate(F.col(found), start, step, lambda s: F.concat(s["out"], F.substring(whole, (s["at"] + 1).cast("int"), F.length(whole))))
    out = find_secrets(documents, text, found)
    return out.withColumn(text, F.when(F.size(found) > 0, masked).otherwise(whole)).drop(found)
