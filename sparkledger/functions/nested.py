"""Array and map expressions with general-purpose list semantics (0-based positions, clamped
slices, first-match removal), built from Spark's higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_math(arr: Column, op: str, operand: float | None = None) -> Column:
    """Element-wise add, sub, mul, div, square, sin or exp; NULL elements stay NULL."""
    ops = {
        "add": lambda x: x + F.lit(operand),
        "sub": lambda x: x - F.lit(operand),
        "mul": lambda x: x * F.lit(operand),
        "div": lambda x: F.try_divide(x, F.lit(operand)),
        "square": lambda x: x * x,
        "sin": F.sin,
        "exp": F.exp,
    }
    return F.transform(arr, ops[op])


def element(arr: Column, index: int) -> Column:
    """Element at a 0-based index (negative counts from the end); NULL when out of range."""
    return F.try_element_at(arr, F.lit(index + 1 if index >= 0 else index))


def slice_list(arr: Column, start: int, stop: int) -> Column:
    """Elements ``start`` to ``stop - 1`` (0-based, clamped like a list slice)."""
    n = F.size(arr)
    lo = F.greatest(F.lit(0), F.when(F.lit(start) < 0, n + start).otherwise(F.least(F.lit(start), n)))
    hi = F.greatest(F.lit(0), F.when(F.lit(stop) < 0, n + stop).otherwise(F.least(F.lit(stop), n)))
    return F.filter(arr, lambda x, i: (i >= lo) & (i < hi))


def keep_then_map(arr: Column, keep, then) -> Column:
    """Filter, then transform (e.g. drop negatives, then double)."""
    return F.transform(F.filter(arr, keep), then)


def product(arr: Column) -> Column:
    """Product of non-NULL elements as a double (1 for an empty list)."""
    return F.aggregate(F.filter(arr, lambda x: x.isNotNull()), F.lit(1.0), lambda acc, x: acc * x.cast("double"))


def count_value(arr: Column, value) -> Column:
    return F.size(F.filter(arr, lambda x: x == F.lit(value)))


def set_at(arr: Column, index: int, value) -> Column:
    """Replace the element at a 0-based index (unchanged when out of range)."""
    return F.transform(arr, lambda x, i: F.when(i == index, F.lit(value)).otherwise(x))


def insert_at(arr: Column, index: int, value) -> Column:
    """Insert before a 0-based index, clamped to the ends like a list insert."""
    n = F.size(arr)
    at = F.least(F.greatest(F.lit(index), F.lit(0)), n) if index >= 0 else F.greatest(n + index, F.lit(0))
    return F.concat(F.slice(arr, 1, at), F.array(F.lit(value)), F.filter(arr, lambda x, i: i >= at))


def delete_at(arr: Column, index: int) -> Column:
    """Remove the element at a 0-based index (negative counts from the end)."""
    n = F.size(arr)
    at = F.lit(index) if index >= 0 else n + index
    return F.filter(arr, lambda x, i: i != at)


def remove_first(arr: Column, value: Column) -> Column:
    """Remove only the first element equal to ``value`` (later copies stay)."""
    pos = F.array_position(arr, value)
    return F.filter(arr, lambda x, i: (i + 1) != pos)


def stable_sort_by(arr: Column, key) -> Column:
    """Sort by a key function, equal keys keeping their original order."""
    indexed = F.transform(arr, lambda x, i: F.struct(key(x).alias("k"), i.alias("i"), x.alias("v")))
    return F.transform(F.array_sort(indexed), lambda s: s["v"])


def map_entries_by_value(m: Column, descending: bool = True) -> Column:
    """A map's keys ordered by value (descending by default), ties by key ascending."""
    entries = F.map_entries(m)
    sign = -1 if descending else 1
    keyed = F.transform(entries, lambda e: F.struct((e["value"] * sign).alias("v"), e["key"].alias("k")))
    return F.transform(F.array_sort(keyed), lambda s: s["k"])


def xpath_texts(c: Column, path: str) -> Column:
    """Texts selected by an XPath expression ending in ``text()``, in document order. The
    document must be well-formed; check that first."""
    return F.xpath(c, F.lit(path))


def xpath_count(c: Column, path: str) -> Column:
    """Number of nodes matched by an XPath expression, as a bigint."""
    return F.xpath_long(c, F.lit(f"count({path})"))


def object_keys(json_text: Column) -> Column:
    """Keys of a text that is one JSON object and nothing else; NULL for any other text."""
    alone = F.json_array_length(F.concat(F.lit("["), json_text, F.lit("]"))) == 1
    return F.when(alone & F.try_parse_json(json_text).isNotNull(), F.json_object_keys(json_text))
