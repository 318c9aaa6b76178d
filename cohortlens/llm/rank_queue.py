"""Byte-pair merging of any number of pieces at once, with a queue of merge ranks.

All pieces lie end to end in one linked list of tokens. The pairs that can
merge wait in buckets, one per rank, which hold places of the list. A bitmap
in two levels marks the ranks that have a bucket, so the next rank is found by
two find-first-set steps. A merge changes two links and adds two pairs at
most; pairs that it has done away with stay in their buckets and are skipped
when met. The work grows with the bytes of the pieces, not with the square of
their lengths, so a piece may be as long as a text.
"""

from __future__ import annotations

import numpy as np

WIDTH = 8  # ranks in a block of the lower level, as a power of two
IN_BLOCK = (1 << WIDTH) - 1


class Ranks:
    """The tokens of a vocabulary by their bytes, with the ranks of all pairs of single bytes at hand."""

    def __init__(self, tokens: dict[bytes, int]):
        self.tokens = tokens
        self.single = [tokens[bytes([byte])] for byte in range(256)]
        self.pairs = np.full((256, 256), -1, np.int64)
        for token, rank in tokens.items():
            if len(token) == 2:
                self.pairs[token[0], token[1]] = rank


def merge(pieces: list[bytes], ranks: Ranks) -> list[list[int]]:
    """Token ids of each piece: its pair of lowest rank merges first, of equal ones the leftmost."""
    get = ranks.tokens.get
    text = b"".join(pieces)
    size = len(text)
    ends = np.cumsum([len(piece) for piece in pieces]).tolist()
    codes = np.frombuffer(text, np.uint8)
    first = np.full(size, -1, np.int64)
    first[:-1] = ranks.pairs[codes[:-1], codes[1:]]
    last = np.asarray([end - 1 for end, piece in zip(ends, pieces) if piece], np.int64)
    first[last] = -1  # no pair crosses from one piece to the next

    tokens: list[bytes | None] = [text[i : i + 1] for i in range(size)]
    after = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    for i in last.tolist():
        after[i] = -1
        if i + 1 < size:
            before[i + 1] = -1
    waiting = first.tolist()  # rank of the pair that starts at each place

    # Places in falling order, so that the leftmost is taken from the end.
    order = np.argsort(first[::-1], kind="stable")
    places = size - 1 - order
    sorted_ranks = first[places]
    starts = np.flatnonzero(np.r_[True, sorted_ranks[1:] != sorted_ranks[:-1]]) if size else np.zeros(0, int)
    stops = [*starts[1:].tolist(), size]
    buckets = {int(sorted_ranks[a]): places[a:b].tolist() for a, b in zip(starts.tolist(), stops) if sorted_ranks[a] >= 0}
    blocks: dict[int, int] = {}
    marked = 0  # blocks that are not empty
    for rank in buckets:
        blocks[rank >> WIDTH] = blocks.get(rank >> WIDTH, 0) | 1 << (rank & IN_BLOCK)
        marked |= 1 << (rank >> WIDTH)

    while marked:
        block = (marked & -marked).bit_length() - 1
        bits = blocks[block]
        rank = (block << WIDTH) + (bits & -bits).bit_length() - 1
        bucket = buckets[rank]
        bucket.sort(reverse=True)
        lower = False
        while bucket and not lower:
            place = bucket.pop()
            if waiting[place] != rank:
                continue
            follower = after[place]
            token = tokens[place] + tokens[follower]
            tokens[place], tokens[follower] = token, None
            waiting[place] = waiting[follower] = -1
            after[place] = further = after[follower]
            if further >= 0:
                before[further] = place
            for left, right in ((before[place], place), (place, further)):
                if left < 0 or right < 0:
                    continue
                waiting[left] = new = get(tokens[left] + tokens[right], -1)
                if new < 0:
                    continue
                # A pair may rank before the one that made it; then it comes first.
                lower = lower or new < rank
                if new in buckets:
                    buckets[new].append(left)
                else:
                    buckets[new] = [left]
                    blocks[new >> WIDTH] = blocks.get(new >> WIDTH, 0) | 1 << (new & IN_BLOCK)
                    marked |= 1 << (new >> WIDTH)
        if not bucket:
            del buckets[rank]
            blocks[block] = bits = blocks[block] & ~(1 << (rank & IN_BLOCK))
            if not bits:
                marked &= ~(1 << block)

    known = ranks.tokens
    return [[known[token] for token in tokens[end - len(piece) : end] if token is not None] for piece, end in zip(pieces, ends)]
