"""Suffix automata over sequences of words."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence


def earlier_matches(passages: Iterable[Sequence[Hashable]]) -> Iterator[list[int]]:
    """Matching statistics of each passage against all before it and its own beginning.

    For each word: how many words, ending with it and within the passage, also
    stand earlier.  One automaton holds what has been read; each passage is
    matched while it is added, in time proportional to its length.
    """
    follow: list[dict] = [{}]
    link, size = [-1], [0]

    def split(state: int, source: int, word: Hashable) -> int:
        """The state of the strings through ``word`` from ``source``, parted from the longer ones of ``state``."""
        if size[state] == size[source] + 1:
            return state
        part = len(size)
        follow.append(follow[state].copy())
        link.append(link[state])
        size.append(size[source] + 1)
        link[state] = part
        while source >= 0 and follow[source].get(word) == state:
            follow[source][word] = part
            source = link[source]
        return part

    for words in passages:
        last, found = 0, []
        for word in words:
            state = follow[last].get(word)
            if state is not None:
                last = split(state, last, word)
                found.append(size[last])
                continue
            state, source = len(size), last
            follow.append({})
            link.append(0)
            size.append(size[last] + 1)
            while source >= 0 and word not in follow[source]:
                follow[source][word] = state
                source = link[source]
            if source >= 0:
                link[state] = split(follow[source][word], source, word)
            found.append(size[link[state]])
            last = state
        yield found
