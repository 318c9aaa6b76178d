"""A bounded memory of results, for work that meets the same few words again and again."""

from __future__ import annotations

from collections.abc import Callable


class Recent:
    """Results by word, made in bulk when first needed; words in steady use stay however many others pass through.

    There are two generations. When the younger holds ``limit`` results, it
    becomes the older one and a new one starts. Words that are met again move
    over to it; those that were not met during a whole generation go.
    """

    def __init__(self, make: Callable[[list[str]], list], limit: int):
        self._make, self._limit = make, limit
        self._young: dict = {}
        self._old: dict = {}

    def results(self, words: set[str]) -> dict:
        """A mapping that holds the results of all these words, among others."""
        if len(self._young) >= self._limit:
            self._old, self._young = self._young, {}
        young, old = self._young, self._old
        absent = []
        for word in words.difference(young):
            if word in old:
                young[word] = old[word]
            else:
                absent.append(word)
        if absent:
            young.update(zip(absent, self._make(absent)))
        return young
