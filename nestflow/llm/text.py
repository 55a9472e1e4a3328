"""Words and their hashes for whole batches of texts, as numpy arrays."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

BLOCK_CHARS = 2_000_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SPACE = re.compile("[ \t-\r]")


def blocks(texts, most: int = BLOCK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about ``most`` characters in all, with the index of each run's first text."""
    first, size, run = 0, 0, []
    for i, text in enumerate(texts):
        run.append(text or "")
        size += len(run[-1])
        if size >= most:
            yield first, run
            first, size, run = i + 1, 0, []
    if run:
        yield first, run


def stretches(texts, most: int = BLOCK_CHARS) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Like :func:`blocks`, but texts longer than ``most`` are cut before white space; with the index of each stretch's text."""
    def cut():
        for i, text in enumerate(texts):
            text, at = text or "", 0
            while len(text) - at > most and (space := SPACE.search(text, at + most)):
                yield i, text[at:space.start()]
                at = space.start()
            yield i, text[at:]

    owner, size, run = [], 0, []
    for i, stretch in cut():
        owner.append(i)
        run.append(stretch)
        size += len(stretch)
        if size >= most:
            yield np.array(owner), run
            owner, size, run = [], 0, []
    if run:
        yield np.array(owner), run


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' code points in one array, a line feed after each text, and where each text starts."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.concatenate(([0], np.cumsum(lengths + 1)[:-1]))


def lower_ascii(codes: np.ndarray) -> np.ndarray:
    return np.where((codes >= 65) & (codes <= 90), codes + np.uint32(32), codes)


def is_space(codes: np.ndarray) -> np.ndarray:
    """The six ASCII white-space characters."""
    return (codes == 32) | ((codes >= 9) & (codes <= 13))


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    return edges[::2], edges[1::2]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_runs(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run: a polynomial in its code points, then mixed. Equal runs hash alike anywhere."""
    if not len(start):
        return np.zeros(0, np.uint64)
    length = end - start
    powers = np.cumprod(np.full(int(length.max()), MULTIPLIER, np.uint64))
    first = np.cumsum(length) - length
    within = np.arange(int(length.sum())) - np.repeat(first, length)
    values = codes[within + np.repeat(start, length)].astype(np.uint64) + np.uint64(1)
    return mixed(np.add.reduceat(values * powers[within], first))
