"""Exact copies, fill-in-the-middle rearrangement and vector clusters against plain Python, odd rows included."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from subweek.llm import centroids, copies, fill_middle

TEXTS = [
    None, "", "", " ", "\t\n", "one", " one", "one ", "Ünï çödé <P> mark", "a" * 20_000, "a" * 20_000, "a" * 19_999 + "b",
    "Some words. " * 900, "Some\n words.\t" * 900, "Some words. " * 899, "x  y\x0bz", "x y z", " em space", "two\twords",
]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, t) for k, t in enumerate(TEXTS)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    # Columns named as those that the operators make.
    return frame.withColumns({n: F.lit(7) for n in ("key", "row", "recipe", "size", "Part", "form", "cluster")})


def expected_copies(rows):
    groups = defaultdict(list)
    for k, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(k)
    return {k: (min(ids), len(ids), k == min(ids), sha(text)) for text, ids in groups.items() for k in ids}


def length_hash(chunk):
    """A hash that many different chunks share."""
    return F.length(chunk).cast("long")


@pytest.mark.parametrize("name, few", [(F.xxhash64, 10_000), (length_hash, 10_000), (length_hash, 1)])
def test_exact_copies(documents, monkeypatch, name, few):
    monkeypatch.setattr(copies, "FEW", few)
    found = copies.exact_copies(documents, name=name).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected_copies(enumerate(TEXTS)) and len(found) == len(TEXTS)


def test_repeated_and_null_keys_keep_one_row(spark):
    rows = [(None, "same"), (None, "same"), (3, "same"), (3, "same"), (None, "other"), (None, "other")]
    found = copies.exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = [(r.doc_id, r.keep_id, r.group_size) for r in found if r.kept]
    assert sorted(kept, key=str) == [(3, 3, 4), (None, None, 2)] and len(found) == 6


def test_chunks_make_up_the_text_and_meet_again_after_an_edit(spark):
    pick = random.Random(4)
    text = " ".join(("word" * pick.randint(1, 4)) + (". " if pick.random() < 0.1 else "") for _ in range(20_000)).replace("  ", " ")
    frame = spark.createDataFrame([(text,), ("Edited start. " + text,)], "text string")
    whole, edited = (r[0] for r in frame.select(copies.chunks(F.col("text"))).collect())
    assert "".join(whole) == text and len(set(whole) & set(edited)) > 0.9 * len(whole)


def expected_arrangement(k, text):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    drawn = [int(sha(f"42:{k}")[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(h % (len(units) + 1) for h in drawn[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or drawn[2] % 100 >= 50:
        return len(units), "plain", None, None, sha(text), sha(text)
    if drawn[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), sha(f"<S>{suffix}<P>{prefix}<M>{middle}"), sha(text)
    return len(units), "psm", len(prefix), len(middle), sha(f"<P>{prefix}<S>{suffix}<M>{middle}"), sha(text)


@pytest.mark.parametrize("piece", [2, fill_middle.PIECE])
def test_rearranged_documents(spark, documents, piece):
    more = documents.union(documents.withColumn("doc_id", F.col("doc_id") + 1000))
    found = {r.doc_id: tuple(r)[1:] for r in fill_middle.digests(more, piece=piece, tasks=3).collect()}
    want = {k + shift: expected_arrangement(k + shift, t or "") for k, t in enumerate(TEXTS) for shift in (0, 1000)}
    assert found == want and {f[1] for f in want.values()} == {"plain", "psm", "spm"}


def test_repeated_documents_do_not_mix(spark, documents):
    nameless = documents.withColumn("doc_id", F.lit(None).cast("long"))
    found = Counter(map(tuple, fill_middle.digests(documents.union(documents).union(nameless), piece=3).collect()))
    assert sum(found.values()) == 3 * len(TEXTS)
    assert all(n == 2 for row, n in found.items() if row[0] is not None)
    assert Counter(r[-1] for r in found.elements()) == Counter(sha(t or "") for t in TEXTS * 3)


def expected_clusters(vectors, count, rounds):
    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    whole = {k: [math.floor(64 * x) for x in v] for k, v in vectors}
    centres = [whole[k] for k in sorted(whole, key=lambda k: sha(f"1:{k}"))[:count]]
    for _ in range(rounds):
        own = {k: nearest(v)[1] for k, v in whole.items()}
        held = [[whole[k] for k in whole if own[k] == c] for c in range(len(centres))]
        centres = [[sum(x) // len(h) for x in zip(*h)] if h else c for h, c in zip(held, centres)]
    return {k: nearest(v)[::-1] + (centres[nearest(v)[1]],) for k, v in whole.items()}


@pytest.mark.parametrize("spread, count", [(3.0, 5), (0.02, 12), (900.0, 40)])
def test_clusters_match_full_comparison(spark, spread, count):
    pick = random.Random(count)
    good = [(k, [pick.gauss(k % 3, spread) for _ in range(6)]) for k in range(300)]
    # Copies make centroids that are equal, so that the smaller number must win.
    good += [(300 + k, good[k % 7][1]) for k in range(60)]
    bad = [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0] * 5 + [None]), (904, [float("nan")] * 6), (905, [float("inf")] * 6)]
    frame = spark.createDataFrame(good + bad, "vec_id long, embedding array<double>").withColumn("distance", F.lit(1))
    found = centroids.cluster(frame, dimensions=6, count=count).collect()
    want = expected_clusters(good, count, centroids.ROUNDS)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in found} == want
    assert {r.inertia for r in found} == {sum(d for _, d, _ in want.values())}
    assert sum({r.cluster: r.cluster_inertia for r in found}.values()) == found[0].inertia


def test_few_huge_and_no_vectors(spark):
    frame = spark.createDataFrame([(1, [1e300, 0.0]), (1, [1e300, 0.0]), (None, [-1e300, 0.0])], "vec_id long, embedding array<double>")
    found = centroids.cluster(frame, dimensions=2).collect()
    assert sorted((str(r.vec_id), r.distance) for r in found) == [("1", 0), ("1", 0), ("None", 0)]
    for frame in (frame.limit(0), frame.where("vec_id = 1").select("vec_id", F.lit(None).cast("array<double>").alias("embedding"))):
        assert centroids.cluster(frame, dimensions=2).collect() == []


def test_no_documents(documents):
    assert copies.exact_copies(documents.limit(0)).collect() == []
    assert fill_middle.digests(documents.limit(0)).collect() == []
