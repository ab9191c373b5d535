"""Suffix arrays and common prefixes of number sequences, with whole-array steps."""

from __future__ import annotations

import numpy as np

LANE = 128


def _sorted(keys: np.ndarray, places: np.ndarray, width: int, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``places`` by key and then by place, and the sorted keys; in one number each if both fit."""
    if key_bits + width <= 63:
        both = np.sort((keys << width) | places)
        return both & ((1 << width) - 1), both >> width
    order = np.lexsort((places, keys))
    return places[order], keys[order]


def suffix_order(tokens: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``tokens`` sorted by at least their first ``depth`` tokens.

    Larsson and Sadakane's refinement: suffixes are grouped by their first few tokens, and groups that
    are not yet single are sorted again by the group of what follows, which doubles the sorted length.
    Tokens are small numbers from 0.
    """
    size = len(tokens)
    if not size:
        return np.zeros(0, dtype=np.int64)
    # A place in the text takes ``width`` bits. As many first tokens as fit before it are sorted at
    # once; 0 stands for what lies behind the end. Equal keys stay in text order.
    width, bits = size.bit_length(), max(1, int(tokens.max() + 1).bit_length())
    done = max(1, (62 - width) // bits)
    packed = np.zeros(size, dtype=np.int64)
    for ahead in range(done):
        packed <<= bits
        packed[: size - ahead] += tokens[ahead:].astype(np.int64) + 1
    order, packed = _sorted(packed, np.arange(size), width, done * bits)
    fresh = np.concatenate([[True], packed[1:] != packed[:-1]])
    group = np.zeros(size + 1, dtype=np.int64)  # place of a group's first member, from 1; 0 is the end
    group[order] = np.maximum.accumulate(np.where(fresh, np.arange(size), 0)) + 1
    while done < depth:
        open_places = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
        if not len(open_places):
            break
        members = order[open_places]
        key = (group[members] << width) | group[np.minimum(members + done, size)]
        members, key = _sorted(key, members, width, 2 * width)
        order[open_places] = members
        fresh[open_places] = np.concatenate([[True], key[1:] != key[:-1]])
        group[members] = np.maximum.accumulate(np.where(fresh[open_places], open_places, 0)) + 1
        done *= 2
    return order


def common_prefixes(tokens: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many tokens each suffix shares with the one before it in ``order``, counted up to ``most``.

    Kasai's rule: going through the text, the length drops by at most one from a suffix to the next.
    Many stretches of the text go through it side by side, one step at a time.
    """
    size = len(tokens)
    before = np.full(size, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([tokens, np.full(1, -1, dtype=tokens.dtype)])
    shared = np.zeros(size, dtype=np.int32)
    at = np.arange(0, size, LANE)
    ends, length = np.minimum(at + LANE, size), np.zeros(len(at), dtype=np.int64)
    while len(at):
        other = before[at]
        more = (other >= 0) & (length < most) & (np.maximum(at, other) + length < size)
        more &= padded[np.minimum(at + length, size)] == padded[np.minimum(other + length, size)]
        length += more
        stop = ~more | (length == most)
        shared[at[stop]] = length[stop]
        length = np.where(stop, np.maximum(length - 1, 0), length)
        length[stop & (other < 0)] = 0
        at = at + stop
        left = at < ends
        if not left.all():
            at, ends, length = at[left], ends[left], length[left]
    return shared[order]


def prefix_classes(tokens: np.ndarray, depth: int) -> np.ndarray:
    """A number for every suffix, equal for those that agree in their first ``depth`` tokens."""
    order = suffix_order(tokens, depth)
    classes = np.empty(len(tokens), dtype=np.int64)
    classes[order] = np.cumsum(common_prefixes(tokens, order, depth) < depth)
    return classes
