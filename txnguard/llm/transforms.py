"""Burrows-Wheeler transforms of sets of short strings, and their merge without sorting the suffixes again.

Every string is read as a circle. A transform lists its suffixes in order; of each it keeps the letter before it, here
five bytes at once. To merge transforms, an interleave says which of them each place of the merged order belongs to.
It begins as one transform after the other, right for suffixes of no letters. A round takes each transform's letters
in the order of the interleave and sorts the interleave by them, which makes it right for one letter more. Suffixes
that a round can't tell apart share that many letters, so the common prefixes come with the rounds.
"""

from __future__ import annotations

import numpy as np

#: Bytes of a letter.
LETTER = 5
#: Most bytes of the strings of one transform: two ranks and a place fill 63 bits.
MOST_BYTES = 1 << 20
_BITS = np.uint64(21)


def stable_order(keys: np.ndarray, bits: int) -> np.ndarray:
    """The stable order of ``keys`` below 2**``bits``, by sorting numbers that hold key and place where these fit."""
    places = max(1, int(len(keys)).bit_length())
    if bits + places > 64:
        return np.argsort(keys, kind="stable")
    packed = np.sort((keys << np.uint64(places)) | np.arange(len(keys), dtype=np.uint64))
    return (packed & np.uint64((1 << places) - 1)).astype(np.int64)


def circles(data: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the strings the letter before it, and the place one letter further on, around its string."""
    end = np.cumsum(size)
    before = np.arange(len(data)) - 1
    before[end - size] = end - 1
    letter, at = np.zeros(len(data), np.uint64), np.arange(len(data))
    for i in range(LETTER):
        at = before[at]
        letter |= data[at].astype(np.uint64) << np.uint64(8 * i)
    further = np.empty_like(at)
    further[at] = np.arange(len(data))
    return letter, further


def suffix_order(letter: np.ndarray, further: np.ndarray, least: int) -> np.ndarray:
    """The order of all suffixes by at least their first ``least`` bytes, which doubles the sorted length each time."""
    keys, bits, known = letter[further], 8 * LETTER, LETTER
    while True:
        order = stable_order(keys, bits)
        if known >= least:
            return order
        ordered = keys[order]
        rank = np.zeros(len(keys), np.uint64)
        rank[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
        keys, bits = (rank << _BITS) | rank[further], 2 * int(_BITS)
        further, known = further[further], 2 * known


def merge(letters: np.ndarray, before: np.ndarray, after: np.ndarray, source: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, group) of the suffixes that have ``length`` bytes, a multiple of a letter's, before their string ends.

    All arrays hold the suffixes of one transform after the other: the letter before each, the bytes before it (all of
    the string for the first suffix, as strings are circles), those after, and the transform. ``place`` is where each
    suffix stands in the merged order, and ``group`` numbers the places; those of one group share ``length`` bytes.
    """
    sources = None
    for known in range(0, length, LETTER):
        # the suffixes that lead to those asked for; a round steps back by one letter, so there are always as many
        taking_part = (before >= length - known) & (after >= known)
        current = letters[taking_part]
        if sources is None:
            sources, group = source[taking_part], np.zeros(len(current), np.int32)
        else:
            ordered = current
            current = np.empty_like(ordered)
            current[np.argsort(sources, kind="stable")] = ordered
        order = stable_order(current, 8 * LETTER)
        now, was = current[order], group[order]
        group = np.zeros(len(order), np.int32)
        np.cumsum((now[1:] != now[:-1]) | (was[1:] != was[:-1]), out=group[1:])
        sources = sources[order]
    return np.argsort(sources, kind="stable"), group
