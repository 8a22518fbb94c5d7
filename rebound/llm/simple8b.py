"""Word-aligned integer coding: a 4-bit selector says how many equal-width values a 64-bit word holds.

Values are coded in blocks of ``BLOCK`` values. Blocks start at a word of their own,
whose position is stored, so blocks can be coded and decoded side by side.
"""

from __future__ import annotations

import numpy as np

#: Values in each block but the last.
BLOCK = 240
# Values per word and bits per value, by selector. Selector 0 is the escape: the next
# word holds one value of more than 60 bits as it is.
COUNTS = np.array([0, 240, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.int64)
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.int64)
ESCAPE = 0


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack unsigned integers; returns the 64-bit words and the first word of each block."""
    if not len(values):
        return np.zeros(0, "<u8"), np.zeros(0, np.int64)
    blocks = -(-len(values) // BLOCK)
    padded = np.zeros(blocks * BLOCK + 1, np.uint64)  # the last one stays zero, for places after a block's end
    padded[:len(values)] = values
    selectors = _selectors(padded[:-1].reshape(blocks, BLOCK)).ravel()

    # Every block chooses its next word in the same step, until all blocks are done.
    at, end = np.arange(blocks) * BLOCK, np.arange(1, blocks + 1) * BLOCK
    steps = []
    while len(at):
        steps.append(at)
        at = at + np.maximum(COUNTS[selectors[at]], 1)
        at, end = at[at < end], end[at < end]
    starts = np.sort(np.concatenate(steps))
    chosen = selectors[starts]
    place = np.arange(len(starts)) + np.cumsum(chosen == ESCAPE) - (chosen == ESCAPE)  # an escaped value takes two words
    words = np.zeros(len(starts) + int((chosen == ESCAPE).sum()), "<u8")
    for selector in np.unique(chosen):
        rows = np.flatnonzero(chosen == selector)
        if selector == ESCAPE:
            words[place[rows] + 1] = padded[starts[rows]]
            continue
        packed = np.full(len(rows), int(selector) << 60, np.uint64)
        left = BLOCK - starts[rows] % BLOCK
        for k in range(int(COUNTS[selector]) if selector > 1 else 0):
            packed |= padded[np.where(k < left, starts[rows] + k, -1)] << np.uint64(k * WIDTHS[selector])
        words[place[rows]] = packed
    return words, place[np.searchsorted(starts, np.arange(blocks) * BLOCK)]


def _selectors(padded: np.ndarray) -> np.ndarray:
    """For every position, the selector that packs most of the values from there on."""
    # The first selector wide enough for each value, less one; 15 where none is.
    bits = np.frexp(padded.astype(np.float64))[1]
    most = np.searchsorted(WIDTHS[1:], np.arange(66)).astype(np.uint8)[bits]
    chosen, span = np.full(padded.shape, ESCAPE, np.uint8), 1
    for selector in range(15, 0, -1):
        while span < COUNTS[selector]:  # the widest value among the next ones, by doubling
            step = min(span, int(COUNTS[selector]) - span)
            most[:, :-step] = np.maximum(most[:, :-step], most[:, step:])
            span += step
        fits = most < selector
        if not fits.any():
            break  # nor do longer runs of narrower values
        chosen[fits] = selector
    return chosen


def decode(words: np.ndarray, count: int, offsets: np.ndarray) -> np.ndarray:
    """The ``count`` values packed in ``words``, whose blocks start at ``offsets``."""
    if not count:
        return np.zeros(0, np.uint64)
    words = np.asarray(words, np.uint64)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for at in np.flatnonzero(selectors == ESCAPE):  # escapes are rare; a raw word can look like one
        if not raw[at]:
            raw[at + 1] = True
    sizes = np.where(raw, 1, COUNTS[selectors])
    widths = np.where(raw, 64, WIDTHS[selectors])
    # Where a word's values go: after those of earlier words of its block.
    ends = np.cumsum(sizes)
    block = np.searchsorted(offsets, np.arange(len(words)), side="right") - 1
    before = ends - sizes
    place = before - before[offsets][block] + block * BLOCK
    out = np.zeros((int(block[-1]) + 2) * BLOCK, np.uint64)
    for width in np.unique(widths[sizes > 0]):
        rows = np.flatnonzero((widths == width) & (sizes > 0))
        n = int(sizes[rows[0]])
        slots = place[rows, None] + np.arange(n)
        if width == 64:
            found = words[rows, None]
        else:
            found = (words[rows, None] >> (np.arange(n) * width).astype(np.uint64)) & np.uint64((1 << int(width)) - 1)
        inside = slots < (block[rows, None] + 1) * BLOCK
        out[slots[inside]] = found[inside]
    return out[:count]
