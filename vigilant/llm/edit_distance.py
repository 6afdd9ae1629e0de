"""Edit distances with Myers' bit vectors: of two texts, or of a pattern and the
best part of a text."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_COUNTERS = 1024
_TOGETHER = 128
#: Characters of a text that is compared on its own.
_LONG = 4000


def letter_masks(pattern: str) -> dict[str, int]:
    """For each character the bits of its places in the pattern."""
    masks: dict[str, int] = {}
    for place, letter in enumerate(pattern):
        masks[letter] = masks.get(letter, 0) | 1 << place
    return masks


def _shared_start(one: str, two: str) -> int:
    """Length of the longest common beginning."""
    low, high = 0, min(len(one), len(two))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == two[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _differing(one: str, two: str) -> tuple[str, str]:
    """Two texts without their common beginning and end."""
    start = _shared_start(one, two)
    one, two = one[start:], two[start:]
    end = _shared_start(one[::-1], two[::-1])
    return one[:len(one) - end], two[:len(two) - end]


def distance(one: str, two: str) -> int:
    """Fewest characters to insert, delete or replace between two texts."""
    one, two = _differing(one, two)
    if not one or not two:
        return len(one) + len(two)
    masks, full, top = letter_masks(one), (1 << len(one)) - 1, 1 << (len(one) - 1)
    up, down, score = full, 0, len(one)
    for letter in two:
        same = masks.get(letter, 0)
        diagonal = ((same & up) + up ^ up) | same | down
        right = down | ~(diagonal | up) & full
        left = up & diagonal
        score += bool(right & top) - bool(left & top)
        right, left = (right << 1 | 1) & full, left << 1 & full
        vertical = same | down
        up = left | ~(vertical | right) & full
        down = right & vertical
    return score


def within(one: str, two: str, limit: int) -> bool:
    """Whether the distance of two texts is at most ``limit``.

    Cut into 2 * limit + 1 pieces, a text keeps more than half of them whole and
    near their place under so few edits; most texts that differ fail this first.
    """
    if abs(len(one) - len(two)) > limit:
        return False
    parts = 2 * limit + 1
    if len(one) >= 2 * parts:
        edges = [len(one) * k // parts for k in range(parts + 1)]
        whole = sum(two.find(one[a:b], max(0, a - limit), b + limit) >= 0 for a, b in zip(edges, edges[1:]))
        if whole <= limit:
            return False
    return distance(one, two) <= limit


def _maybe_within(ones: list[str], twos: list[str], limits: list[int]) -> list[bool]:
    """For each pair of texts, False if their distance surely exceeds its limit.

    One edit changes at most three groups of three letters into three others.  Texts
    that differ in more groups than the limit explains need no closer look.
    """
    possible: list[bool] = []
    for first in range(0, len(ones), _TOGETHER):
        chosen = slice(first, first + _TOGETHER)
        texts = ones[chosen] + twos[chosen]
        pairs = len(texts) // 2
        letters = np.frombuffer("".join([*texts, "  "]).encode("utf-32-le", "surrogatepass"), np.uint32)
        groups = (letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA6B)
                  + letters[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(22)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        owners = np.repeat(np.arange(len(texts)) * _COUNTERS, sizes)
        counts = np.bincount(owners + groups, minlength=len(texts) * _COUNTERS).reshape(2, pairs, _COUNTERS)
        # The last two groups of a text reach into the next one.
        most = 6 * np.array(limits[chosen]) + 4
        possible += (np.abs(counts[0] - counts[1]).sum(axis=1) <= most).tolist()
    return possible


def _letters_by_place(texts: Sequence[str], sizes: np.ndarray, margin: int, blank: int) -> np.ndarray:
    """A column of letters for each text, with blanks around it."""
    letters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = np.uint16 if letters.max(initial=0) < (1 << 16) - 2 else np.uint32
    table = np.full((len(texts), sizes.max() + 2 * margin), blank, kind)
    place = np.arange(table.shape[1]) - margin
    table[(place >= 0) & (place < sizes[:, None])] = letters + 2
    return np.ascontiguousarray(table.T)


def _banded(ones: Sequence[str], twos: Sequence[str], limit: int) -> np.ndarray:
    """Distances of pairs in order of their joint length, right where they are at most ``limit``.

    Places i and j of two texts lie on the diagonal j - i; a distance within the
    limit never leaves the diagonals up to the limit.  All pairs advance together,
    and cells with one sum i + j don't depend on each other.  Sums are even and odd
    in turn, and so are their diagonals.
    """
    band = limit + limit % 2
    sizes, others = (np.fromiter(map(len, texts), np.int64, len(texts)) for texts in (ones, twos))
    one = _letters_by_place(ones, sizes, band + 2, 0)[::-1].copy()
    two = _letters_by_place(twos, others, band + 2, 1)
    far = 1 << 14
    even, odd = np.full((band + 1, len(ones)), far, np.int16), np.full((band + 2, len(ones)), far, np.int16)
    even[band // 2] = 0
    totals, found = sizes + others, np.zeros(len(ones), np.int64)
    ends = np.searchsorted(totals, np.arange(totals[-1] + 2))
    for total in range(totals[-1] + 1):
        lowest = -band + total % 2
        cells, near = (odd[1:-1], even) if total % 2 else (even, odd)
        if total:
            i, j = (total - lowest) // 2, (total + lowest) // 2
            a, b = len(one) - (band + 2) - i, band + 1 + j
            cells += one[a:a + len(cells)] != two[b:b + len(cells)]
            np.minimum(cells, np.minimum(near[:-1], near[1:]) + np.int16(1), out=cells)
        done = np.arange(ends[total], ends[total + 1])
        if len(done):
            found[done] = cells[(others[done] - sizes[done] - lowest) // 2, done]
    return found


def all_within(ones: list[str], twos: list[str], limits: list[int]) -> list[bool]:
    """``within`` for many pairs at once, which is faster for all but very long texts."""
    result = [False] * len(ones)
    together = []
    for k, possible in enumerate(_maybe_within(ones, twos, limits)):
        if possible and max(len(ones[k]), len(twos[k])) > _LONG:
            result[k] = within(ones[k], twos[k], limits[k])
        elif possible and abs(len(ones[k]) - len(twos[k])) <= limits[k]:
            one, two = _differing(ones[k], twos[k])
            together.append((len(one) + len(two), k, one, two))
    together.sort()
    for first in range(0, len(together), _TOGETHER):
        _, chosen, one, two = zip(*together[first:first + _TOGETHER])
        found = _banded(one, two, max(limits[k] for k in chosen))
        for k, edits in zip(chosen, found.tolist()):
            result[k] = edits <= limits[k]
    return result


def best_end(masks: dict[str, int], size: int, text: str) -> tuple[int, int]:
    """Smallest edit distance between the pattern and any part of ``text``,
    with the first place after such a part."""
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, score = full, 0, size
    best = (size, 0)
    for place, letter in enumerate(text, 1):
        same = masks.get(letter, 0)
        diagonal = ((same & up) + up ^ up) | same | down
        right = down | ~(diagonal | up) & full
        left = up & diagonal
        score += bool(right & top) - bool(left & top)
        right, left = right << 1 & full, left << 1 & full
        vertical = same | down
        up = left | ~(vertical | right) & full
        down = right & vertical
        if score < best[0]:
            best = (score, place)
    return best
