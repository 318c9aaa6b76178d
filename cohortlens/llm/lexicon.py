"""A word lexicon as a minimal acyclic transducer in one flat block of memory.

Sorted words are compiled into the smallest automaton that accepts them:
words share their prefixes as in a trie, and equal suffixes are stored once.
Every edge carries the number of words that sort before the ones behind it,
so following a word's bytes also sums up its position in sorted order, and
that position leads to the word's token ids.

The compiled block holds only integers. A process maps it into memory from a
file and reads just the pages that its words touch.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Mapping

import numpy as np


def compile_lexicon(entries: Mapping[str, list[int]]) -> bytes:
    """Compile words and their token ids into one block; see ``Lexicon`` for reading it."""
    words = sorted((word.encode(), ids) for word, ids in entries.items())
    # A state is (final, ((byte, target), ...)); equal states are one.
    known: dict[tuple, int] = {}
    states: list[tuple] = []

    def store(state: list) -> int:
        key = (state[0], tuple(state[1]))
        if key not in known:
            known[key] = len(states)
            states.append(key)
        return known[key]

    open_path: list[list] = [[False, []]]  # the states along the last word, not stored yet
    last = b""

    def close(depth: int) -> None:
        while len(open_path) > depth + 1:
            target = store(open_path.pop())
            open_path[-1][1].append((last[len(open_path) - 1], target))

    for word, _ in words:
        common = 0
        while common < min(len(word), len(last)) and word[common] == last[common]:
            common += 1
        close(common)
        last = word
        open_path.extend([False, []] for _ in word[common:])
        open_path[-1][0] = True
    close(0)
    root = store(open_path[0])

    behind = np.zeros(len(states), np.int64)  # words accepted from a state; targets are stored first
    first, labels, targets, skipped = [0], [], [], []
    for i, (final, edges) in enumerate(states):
        total = int(final)
        for label, target in edges:
            labels.append(label)
            targets.append(target)
            skipped.append(total)
            total += int(behind[target])
        behind[i] = total
        first.append(len(labels))
    finals = [int(final) for final, _ in states]
    ids_from = np.cumsum([0, *(len(ids) for _, ids in words)])
    ids = [i for _, word_ids in words for i in word_ids]
    parts = [np.asarray(x, np.int32) for x in (first, finals, labels, targets, skipped, ids_from, ids)]
    header = np.asarray([root, *(len(x) for x in parts)], np.int32)
    return b"".join(x.tobytes() for x in (header, *parts))


class Lexicon:
    """Looks words up in a compiled block, mapped into memory from an unnamed file."""

    def __init__(self, block: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(block)
            file.flush()
            data = np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), np.int32)
        self._root = int(data[0])
        first, self._finals, labels, self._targets, self._skipped, self._ids_from, self._ids = np.split(data[8:], np.cumsum(data[1:7]))
        # Edges lie in the order of their states and labels, so both together are a sorted key.
        states = np.repeat(np.arange(len(first) - 1), np.diff(first))
        self._edges = states * 256 + labels

    def find(self, words: list[str]) -> list[bytes | None]:
        """Token ids of each word, as little-endian 32-bit integers; None for those that the lexicon lacks.

        All words take a step of the automaton together.
        """
        raw = [word.encode() for word in words]
        codes = np.frombuffer(b"".join(raw), np.uint8)
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        starts = np.cumsum(lengths) - lengths
        states = np.full(len(raw), self._root, np.int64)
        positions = np.zeros(len(raw), np.int64)
        there = np.ones(len(raw), bool)
        walking, depth = np.flatnonzero(lengths), 0
        while len(walking) and len(self._edges):
            wanted = states[walking] * 256 + codes[starts[walking] + depth]
            edges = np.minimum(np.searchsorted(self._edges, wanted), len(self._edges) - 1)
            known = self._edges[edges] == wanted
            there[walking[~known]] = False
            walking, edges = walking[known], edges[known]
            positions[walking] += self._skipped[edges]
            states[walking] = self._targets[edges]
            depth += 1
            walking = walking[lengths[walking] > depth]
        there &= self._finals[states] == 1
        out: list[bytes | None] = [None] * len(raw)
        for i in np.flatnonzero(there).tolist():
            out[i] = self._ids[self._ids_from[positions[i]] : self._ids_from[positions[i] + 1]].tobytes()
        return out
