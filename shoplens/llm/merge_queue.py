"""Merging the pairs of one word, best rank first, with a priority queue over a doubly linked list."""

from __future__ import annotations

from heapq import heapify, heappop, heappush

LOW = (1 << 32) - 1


def merged(word: list[int], pairs: dict[tuple[int, int], int]) -> list[int]:
    """The symbols left of ``word`` once no pair merges any more.

    ``pairs`` gives for two symbols the rank of their merge << 32 | the symbol that they
    make. Lower ranks merge first, and of equal ranks the leftmost pair. Takes about
    n log n steps for n symbols. Symbols must not be -1.
    """
    end, find = len(word), pairs.get
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))
    queue = [merge & ~LOW | i for i, pair in enumerate(zip(word, word[1:], strict=False)) if (merge := find(pair)) is not None]
    heapify(queue)
    while queue:
        best = heappop(queue)
        here = best & LOW
        gone = after[here]
        if gone == end or (merge := find((word[here], word[gone]))) is None or merge >> 32 != best >> 32:
            continue  # the pair at this place has changed since
        word[here], word[gone] = merge & LOW, -1
        follower, leader = after[gone], before[here]
        after[here] = follower
        if follower < end:
            before[follower] = here
            if (merge := find((word[here], word[follower]))) is not None:
                heappush(queue, merge & ~LOW | here)
        if leader >= 0 and (merge := find((word[leader], word[here]))) is not None:
            heappush(queue, merge & ~LOW | leader)
    return [symbol for symbol in word if symbol != -1]
