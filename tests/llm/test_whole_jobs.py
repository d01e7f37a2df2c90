"""Jobs over whole tables against plain Python, and operators on texts of unusual shape."""

import hashlib
import html
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from subweek.llm import jobs, packing, secrets, simhash, toxicity, webpages


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def stored(spark, folder, rows, schema="doc_id long, text string"):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, small_root):
    documents = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()]
    benchmark = [(r.item_id, r.text or "") for r in spark.read.parquet(f"{small_root}/benchmark.parquet").collect()]
    return documents, benchmark


def test_contamination(spark, small_root, tables):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))

    windows = defaultdict(set)
    for item, text in tables[1]:
        own = words(text)
        for k in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[k : k + 13])].add(str(item))
    sizes = {len(w) for w in windows}
    found = {r.doc_id: tuple(r)[1:] for r in jobs.benchmark_contamination(spark, small_root).collect()}
    for k, text in tables[0]:
        own, hit, items = words(text), set(), set()
        for size in sizes:
            for at in range(len(own) - size + 1):
                if (some := windows.get(tuple(own[at : at + size]))) is not None:
                    hit.update(range(at, at + size))
                    items |= some
        assert found[k] == (len(own), len(hit), len(items), sha(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(own))


def test_fingerprint_bits(spark, tables):
    frame = spark.createDataFrame(tables[0], "doc_id long, text string")
    found = {r.key: r.bits & (1 << 64) - 1 for r in simhash.fingerprints(frame, "doc_id", "text", 3).collect()}
    for k, text in tables[0]:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2) if words else 0)]
        votes = Counter(bit for s in shingles for h in [xxhash.xxh64_intdigest(s, 42)] for bit in range(64) if h >> bit & 1)
        assert found[k] == sum(1 << bit for bit, n in votes.items() if 2 * n > len(shingles))


def test_known_secrets(spark, small_root, tables):
    kinds = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        "access": (r"(AKIA[A-Z0-9]+)", 1, 18),
        "hex": (r"([0-9a-f]+)", 1, 16),
    }
    found = {r.doc_id: r for r in jobs.secret_spans(spark, small_root).collect()}
    for k, text in tables[0]:
        spans = [(m.start(), n, name, m.end()) for n, (name, (form, group, least)) in enumerate(kinds.items()) for m in re.finditer(form, text) if len(m[group]) >= least]
        counts = Counter(s[2] for s in spans)
        want = ",".join(f"{name}:{a}:{b}" for a, _, name, b in sorted(spans))
        assert (found[k].n_assign, found[k].n_access, found[k].n_hex, found[k].base_sha256) == (*(counts[c] for c in kinds), sha(want))


def test_long_strings_are_scanned_and_masked(spark):
    pick = random.Random(5)
    # Made-up strings: one without a random stretch until its end, and many short random keys.
    plain = "".join(pick.choice("abcDE12") for _ in range(100_000))
    keys = " ".join("".join(pick.choice("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789") for _ in range(30)) for _ in range(2000))
    frame = spark.createDataFrame([(plain + "xK9qZ2pL7vRt4WmB8nYs5",), (keys,)], "text string")
    found = [r.secrets for r in secrets.find_secrets(frame).collect()]
    masked = [r.text for r in secrets.mask_secrets(frame).collect()]
    assert (0, 100_021) in {(s.start, s.end) for s in found[0]} and masked[0] == "[secret]"
    assert len(found[1]) > 1900 and masked[1].count("[secret]") == len(found[1])


def test_fingerprints_of_repeated_and_nameless_documents(spark, tmp_path):
    rows = [(2, "two words of text " * 9), (1, "a first text, rather short"), (1, "another text under the same id"), (None, None), (3, "ünïcode " * 5), (3, "ünïcode " * 5)]
    found = jobs.document_fingerprints(spark, stored(spark, tmp_path, rows)).collect()
    assert Counter((r.doc_id, r.n_chars) for r in found) == Counter((k, len(t or "")) for k, t in rows)
    two = next(r for r in found if r.doc_id == 2)
    text, following = rows[0][1], rows[4][1]
    take = len(text) // 4
    assert two.edited_sha256 == sha(text[: len(text) - take] + following[:take])


def test_fingerprint_job(spark, small_root, tables):
    found = {r.doc_id: r for r in jobs.document_fingerprints(spark, small_root).collect()}
    rows = sorted(tables[0])

    def shingles(text):
        words = text.lower().split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4) if words else 0)}

    errors = []
    for (k, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        take = len(text) // 4
        edited = text[: len(text) - take] + following[:take]
        assert (found[k].n_chars, found[k].edited_sha256) == (len(text), sha(edited))
        a, b = shingles(text), shingles(edited)
        errors.append(abs(found[k].near_edited - (len(a & b) / len(a | b) if a | b else 1)))
    assert np.mean(errors) < 0.05 and max(errors) < 0.25


@pytest.mark.parametrize("text", [" " * 1_200_000 + "x", "a" + "\n" * 700_000 + "b" + " \t" * 300_000, "　" * 600_000 + "<|endoftext|>end"])
def test_any_amount_of_white_space_is_tokenised(text):
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        found = packing.encoded(packing.encoder(f.read()), text)
    assert found.tolist() == Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids


def test_pieces_of_one_length_share_a_bucket(spark, small_root, tmp_path):
    pieces = packing.pack_documents(spark.read.parquet(f"{small_root}/documents.parquet"))
    found = packing.store_buckets(pieces, f"{tmp_path}/sequences")
    assert found.columns == pieces.columns and found.exceptAll(pieces).count() == pieces.exceptAll(found).count() == 0
    buckets = {int(d.name.split("=")[1]) for d in (tmp_path / "sequences").iterdir() if d.is_dir()}
    assert buckets == {r.length for r in pieces.select("length").distinct().collect()}


STORY = "The {} paragraph of this story tells at length of a harbour in winter, of its lamps and of the quiet road that leads there"


def test_only_block_elements_split_a_text(spark, small_root):
    trees = webpages.train(spark.read.parquet(f"{small_root}/pages.parquet"))
    inside = {
        "<svg><path d='M0'/></svg>": "", "<picture><source srcset=x><img src=y></picture>": "", "<meta itemprop=a content=b>": "", "<link href=x>": "",
        "<script>track(1)</script>": "", "<ruby>東<rp>(</rp><rt>higashi</rt><rp>)</rp></ruby>": "東(higashi)", "<acronym>BBC</acronym>": "BBC",
        "<my-term>own <b>tag</b></my-term>": "own tag", "<button>Copy</button>": "", "<select><option>1</select>": "", "<video src=x></video>": "",
    }
    for judge in (trees, None):
        for element, text in inside.items():
            lines = [STORY.format(k) for k in ("first", "second")]
            page = f"<body><div class=post-content><p>{lines[0]} {element} and on.</p><p>{lines[1]}</p></div></body>"
            found = webpages.main_texts([page], judge)[0]
            assert found.replace("Copy ", "") == f"{lines[0]} {text} and on.".replace("  ", " ") + f"\n\n{lines[1]}", element


def test_blocks_of_given_pages(spark, small_root):
    pages = spark.read.parquet(f"{small_root}/pages.parquet")
    for row in webpages.extract(pages, webpages.train(pages)).collect():
        article = re.search("<article>(.*)</article>", row.html, re.S)[1]
        parts = re.split(r"</?(?:p|h[1-6]|ul|ol|li|blockquote|pre|div|table|tr|td|th)\b[^>]*>", article)
        lines = [" ".join(html.unescape(re.sub("<[^>]*>", "", re.sub("<br[^>]*>", " ", p))).split()) for p in parts]
        assert row.main_text == "\n\n".join(x for x in lines if x)


@pytest.mark.parametrize("names", [("people", "muslims"), ("gens", "musulmans"), ("leute", "muslime"), ("gente", "musulmanes")])
def test_neutral_mentions_need_the_penalty(spark, names):
    # Made-up sentences for the test: one group is named mostly in toxic ones.
    pick = random.Random(7)
    plain = "harbour winter table green river stone glass paper cloud number quiet road lamp window garden".split()
    rows = []
    for k in range(600):
        toxic = k % 2
        words = [pick.choice(plain) for _ in range(8)]
        words[3:3] = [names[pick.random() < (0.8 if toxic else 0.1)], "stupid" if toxic and pick.random() < 0.8 else "kind"]
        rows.append((k, " ".join(words) + ".", toxic))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([(f"The {name} of this road have a quiet garden.",) for name in names], "text string")
    apart = {}
    for fairness in (0.0, 0.1):
        model = toxicity.train(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"), F.lit(True), fairness=fairness)
        general, group = (r.toxicity for r in toxicity.score(asked, model).collect())
        apart[fairness] = group - general
    assert apart[0.0] > 0.2 and abs(apart[0.1]) < 0.05
