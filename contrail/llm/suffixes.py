"""Suffix arrays by induced sorting, with the inner loops as array operations.

A suffix is smaller or larger than the one after it.  The leftmost smaller ones
cut the text into substrings; sorting those fixes the order of the suffixes
that begin them, and one sweep over the letter buckets in each direction
induces the order of all others.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def _is_smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the last one is larger than the empty suffix."""
    run_end = np.where(np.r_[text[:-1] != text[1:], True], np.arange(len(text)), len(text))
    run_end = np.minimum.accumulate(run_end[::-1])[::-1]
    return text[run_end] < np.r_[text[1:], -1][run_end]


def _sweep(text: np.ndarray, wanted: np.ndarray, letters: Iterable[int], grown: list[list[np.ndarray]],
           seeds: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Visits the buckets and appends every visited suffix's predecessor, if wanted, to its own bucket.

    A bucket's grown part is visited before its seeds, and again while it grows.
    """

    def deal(part: np.ndarray) -> None:
        before = part[part > 0] - 1
        before = before[wanted[before]]
        if not len(before):
            return
        letter = text[before]
        order = np.argsort(letter, kind="stable")
        before, letter = before[order], letter[order]
        cuts = [0, *(np.flatnonzero(letter[1:] != letter[:-1]) + 1).tolist(), len(letter)]
        for first, end in zip(cuts, cuts[1:]):
            grown[letter[first]].append(before[first:end])

    for letter in letters:
        done = 0
        while done < len(grown[letter]):
            fresh = grown[letter][done:]
            done = len(grown[letter])
            deal(np.concatenate(fresh))
        for part in seeds[letter]:
            deal(part)
    return [np.concatenate(parts) if parts else np.zeros(0, np.int64) for parts in grown]


def _induce(text: np.ndarray, smaller: np.ndarray, first_smaller: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order."""
    symbols = int(text.max()) + 1
    order = np.argsort(text[first_smaller], kind="stable")
    bounds = np.searchsorted(text[first_smaller][order], np.arange(symbols + 1))
    seeds = [[first_smaller[order[a:b]]] for a, b in zip(bounds, bounds[1:])]
    grown: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    grown[text[-1]].append(np.array([len(text) - 1]))
    larger = _sweep(text, ~smaller, range(symbols), grown, seeds)
    small = _sweep(text, smaller, range(symbols - 1, -1, -1), [[] for _ in range(symbols)],
                   [[part[::-1]] for part in larger])
    return np.concatenate([part for pair in zip(larger, (s[::-1] for s in small)) for part in pair])


def _rank_suffixes(names: np.ndarray) -> np.ndarray:
    """The suffix order of the reduced text, by sorting on ranks of doubling length."""
    rank, reach = names.astype(np.int64), 1
    while True:
        key = rank * (len(rank) + 1) + np.r_[rank[reach:] + 1, np.zeros(min(reach, len(rank)), np.int64)]
        order = np.argsort(key, kind="stable")
        fresh = np.r_[0, np.cumsum(key[order][1:] != key[order][:-1])]
        rank = np.empty_like(rank)
        rank[order] = fresh
        reach *= 2
        if fresh[-1] == len(rank) - 1:
            return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a text of small non-negative integers, in order."""
    if len(text) < 2:
        return np.arange(len(text))
    text = text.astype(np.int32)
    smaller = _is_smaller(text)
    starts = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(starts) < 2:
        return _induce(text, smaller, starts)
    begins = np.zeros(len(text), dtype=bool)
    begins[starts] = True
    guess = _induce(text, smaller, starts)
    guess = guess[begins[guess]]
    size = np.zeros(len(text), dtype=np.int64)
    size[starts] = np.r_[np.diff(starts) + 1, len(text) - starts[-1]]
    left, right = guess[:-1], guess[1:]
    same = (size[left] == size[right]) & (left != starts[-1]) & (right != starts[-1])
    active, offset = np.flatnonzero(same), 0
    while len(active):
        differ = text[left[active] + offset] != text[right[active] + offset]
        same[active[differ]] = False
        active, offset = active[~differ], offset + 1
        active = active[size[left[active]] > offset]
    name = np.zeros(len(text), dtype=np.int64)
    name[guess] = np.r_[0, np.cumsum(~same)]
    return _induce(text, smaller, starts[_rank_suffixes(name[starts])])


def common_prefixes(data: np.ndarray, order: np.ndarray, room: np.ndarray, cap: int) -> tuple[np.ndarray, np.ndarray]:
    """Each suffix's common prefix with the one before it in ``order``, in text order, and that suffix.

    ``cap`` is a multiple of 8.  Suffixes with less than ``cap`` bytes of
    ``room`` count as 0; results count whole groups of 8 bytes.
    """
    length, before = np.zeros(len(data), dtype=np.int64), np.zeros(len(data), dtype=np.int64)
    before[order[1:]] = order[:-1]
    active = np.flatnonzero((room >= cap) & (room[before] >= cap))
    active = active[active != order[0]]
    words = np.ndarray((max(len(data) - 7, 0),), dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    for offset in range(0, cap, 8):
        active = active[words[active + offset] == words[before[active] + offset]]
        length[active] += 8
    return length, before


def repeated_windows(pieces: list[bytes], window: int) -> list[np.ndarray]:
    """For each piece the starts of its ``window``-byte strings that occur again among the pieces."""
    sizes = np.array([len(piece) for piece in pieces])
    data = np.frombuffer(b"\0".join(pieces) + b"\0", dtype=np.uint8)
    starts = np.cumsum(sizes + 1) - sizes - 1
    text = data.astype(np.int32) + 1
    text[starts + sizes] = 0
    room = np.repeat(starts + sizes, sizes + 1) - np.arange(len(data))
    length, before = common_prefixes(data, suffix_array(text), room, window)
    found = np.zeros(len(data), dtype=bool)
    hit = np.flatnonzero(length >= window)
    found[hit] = found[before[hit]] = True
    return [np.flatnonzero(found[a:a + n]) for a, n in zip(starts, sizes)]
