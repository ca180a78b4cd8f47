"""Bitsets for exact sets of integers from 0 to `max_value`, such as the periods of a day.

A bitset is a fixed-width aggregate, so values are deduplicated map-side and only one small row per
group is shuffled. `count_distinct` would shuffle every distinct value instead.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    expr,
    get,
    when,
    zeroifnull,
)

_WORD_BITS = 64


def _word_indices(max_value: int) -> range:
    return range(max_value // _WORD_BITS + 1)


def _word_index(value: Column) -> Column:
    return (value / _WORD_BITS).cast("int")


def collect_bitset(value: Column, max_value: int) -> Column:
    """Aggregate a group's values into a bitset, ignoring nulls."""
    mask = call_function("shiftleft", expr("1L"), value % _WORD_BITS)
    word_index = _word_index(value)
    word_masks = [
        when(word_index == i, mask).otherwise(0) for i in _word_indices(max_value)
    ]
    return array(*map(bit_or, word_masks))


def count_distinct_members(value: Column, max_value: int) -> Column:
    """Count the distinct values in a group, ignoring nulls."""
    return set_size(collect_bitset(value, max_value), max_value)


def union_over(bitset: Column, window: WindowSpec, max_value: int) -> Column:
    """Return the union of the bitsets in a window frame, ignoring null bitsets."""
    words = [bit_or(bitset[i]).over(window) for i in _word_indices(max_value)]
    return array(*map(zeroifnull, words))


def difference(left: Column, right: Column, max_value: int) -> Column:
    """Return the bitset of values that are in `left` but not in `right`."""
    indices = _word_indices(max_value)
    return array(*[left[i].bitwiseAND(bitwise_not(right[i])) for i in indices])


def set_size(bitset: Column, max_value: int) -> Column:
    """Return the cardinality of a bitset."""
    first, *rest = [bit_count(bitset[i]) for i in _word_indices(max_value)]
    return sum(rest, first).cast("bigint")


def has_member(bitset: Column, value: Column) -> Column:
    """Check whether a bitset contains a value. A null bitset is treated as empty."""
    return bit_get(get(bitset, _word_index(value)), value % _WORD_BITS).eqNullSafe(1)
