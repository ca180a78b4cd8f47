"""Check whether two strings are within a given Levenshtein distance."""

import math

_EARLY_EXIT_INTERVAL = 32
_ANCHOR_LENGTH = 12
_MAX_ANCHOR_OFFSET = 256


def within_distance(left: str, right: str, max_distance: int) -> bool:
    """Check whether the edit distance is at most `max_distance`.

    The result is exact. Cheap bounds resolve most pairs, so few need the full computation.
    """
    if abs(len(left) - len(right)) > max_distance:
        return False
    left, right = _strip_common_affixes(left, right)
    return (
        max(len(left), len(right)) <= max_distance
        or _distance_upper_bound(left, right) <= max_distance
        or levenshtein(left, right, max_distance) <= max_distance
    )


def levenshtein(left: str, right: str, max_distance: float = math.inf) -> int:
    """Return the edit distance, or exit early with a lower bound that exceeds `max_distance`.

    Uses the bit-parallel algorithm of Myers (1999), which stores a column of the dynamic
    programming matrix in two bit vectors. The early exit is safe because values never decrease
    along the diagonal that leads to the result.
    """
    right, left = sorted([left, right], key=len)
    char_masks = {}
    for i, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    mask = (1 << len(left)) - 1
    v_pos, v_neg = mask, 0
    for j, char in enumerate(right):
        if j % _EARLY_EXIT_INTERVAL == 0:
            prefix_mask = mask >> (len(right) - j)
            lower_bound = (
                j
                + (v_pos & prefix_mask).bit_count()
                - (v_neg & prefix_mask).bit_count()
            )
            if lower_bound > max_distance:
                return lower_bound
        match_or_neg = char_masks.get(char, 0) | v_neg
        diag_zero = (((match_or_neg & v_pos) + v_pos) ^ v_pos) | match_or_neg
        h_pos = (v_neg | mask ^ (diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | mask ^ (diag_zero | h_pos)) & mask
        v_neg = h_pos & diag_zero & mask
    return len(right) + v_pos.bit_count() - v_neg.bit_count()


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    return (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )


def _distance_upper_bound(left: str, right: str) -> int:
    """Return an upper bound on the edit distance by recursively splitting at a common substring.

    Segments with no anchor match are counted as fully replaced.
    """
    left, right = _strip_common_affixes(left, right)
    if min(len(left), len(right)) >= 2 * _ANCHOR_LENGTH:
        radius = _MAX_ANCHOR_OFFSET + abs(len(left) - len(right))
        for eighth in (4, 3, 5, 2, 6):
            split = (len(left) - _ANCHOR_LENGTH) * eighth // 8
            match = right.find(
                left[split : split + _ANCHOR_LENGTH],
                max(split - radius, 0),
                split + radius,
            )
            if match >= 0:
                prefix_bound = _distance_upper_bound(left[:split], right[:match])
                return prefix_bound + _distance_upper_bound(left[split:], right[match:])
    return max(len(left), len(right))
