"""The searches for common passages against brute force, on short strings of few letters."""

import random

import numpy as np

from subweek.llm.automata import earlier_matches
from subweek.llm.transform import shared_windows


def strings(pick: random.Random) -> list[bytes]:
    return [bytes(pick.choice(b"ab\x00") for _ in range(pick.randint(0, 12))) for _ in range(pick.randint(0, 8))]


def test_matches_with_what_stands_earlier():
    pick = random.Random(1)
    for _ in range(300):
        passages, seen = strings(pick), {b""}
        for passage, found in zip(passages, earlier_matches(passages)):
            for end, length in enumerate(found, 1):
                endings = [passage[k:end] for k in range(end + 1)]
                assert length == max(len(e) for e in endings if e in seen)
                seen.update(endings)


def test_windows_shared_at_the_same_distance_from_an_anchor():
    pick = random.Random(2)
    for _ in range(500):
        texts, window = strings(pick), pick.randint(1, 5)
        anchor = np.array([pick.randint(0, len(t)) for t in texts], np.int32)
        places = {(k, i): (t[i : i + window], i - anchor[k]) for k, t in enumerate(texts) for i in range(len(t) - window + 1)}
        want = sorted(p for p, v in places.items() if any(v == other and p != q for q, other in places.items()))
        assert [*zip(*(c.tolist() for c in shared_windows(texts, anchor, window)))] == want
