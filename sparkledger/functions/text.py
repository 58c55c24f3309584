"""String expressions: casing, phone formats, stripping, slicing, regex search and word splits.

All functions return ``Column`` expressions so they compose inside ``select``/``withColumns``
and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as a general-purpose language's str.split/strip sees it: Unicode White_Space
# plus the four ASCII information separators (U+001C to U+001F).
WHITESPACE_CLASS = r"[\s\x{1C}-\x{1F}]"
_U = "(?U)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Casing ------------------------------------------------------------------------------------


def title_case(c: str | Column) -> Column:
    """Upper-case the first character of each space-separated run and lower-case the rest.

    Only the space character separates words, so 'mary-ann' gives 'Mary-ann' and tabs do not
    start a new word. Case mapping covers accented letters.
    """
    return F.initcap(col(c))


def capitalize_first(c: str | Column) -> Column:
    """Upper-case only the first character and lower-case the rest of the text."""
    c = col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2147483647)))


def format_phone(c: str | Column) -> Column:
    """'(XXX)' + characters 1-3 + '-' + characters 4-7 of the raw phone; NULL stays NULL."""
    c = col(c)
    return F.concat(F.lit("(XXX)"), F.substring(c, 1, 3), F.lit("-"), F.substring(c, 4, 4))


# Stripping and cleaning --------------------------------------------------------------------


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing white space (Unicode white space, tabs included)."""
    return F.regexp_replace(col(c), f"{_U}^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def strip_leading(c: str | Column, chars: str) -> Column:
    """Remove every leading character that is in ``chars``."""
    return F.regexp_replace(col(c), "^[" + _char_class(chars) + "]+", "")


def strip_trailing(c: str | Column, chars: str) -> Column:
    """Remove every trailing character that is in ``chars``."""
    return F.regexp_replace(col(c), "[" + _char_class(chars) + r"]+\z", "")


def keep_alphanumeric(c: str | Column) -> Column:
    """Drop every character that is not an ASCII letter or digit."""
    return F.regexp_replace(col(c), "[^A-Za-z0-9]", "")


def _char_class(chars: str) -> str:
    return "".join("\\" + ch if ch in "\\^-]" else ch for ch in chars)


# Slicing -----------------------------------------------------------------------------------


def char_at(c: str | Column, index: int) -> Column:
    """Character at a 1-based position ('' past the end)."""
    return F.substring(col(c), index, 1)


def last_chars(c: str | Column, n: int) -> Column:
    """The last ``n`` characters, or the whole text when shorter."""
    c = col(c)
    return F.when(F.length(c) <= n, c).otherwise(F.substring(c, -n, n))


def every_other_char(c: str | Column) -> Column:
    """Characters at positions 1, 3, 5, ... (a stride of two)."""
    return F.regexp_replace(col(c), "(?s)(.).?", "$1")


def replace_first(c: str | Column, old: str, new: str) -> Column:
    """Replace only the first occurrence of ``old``; unchanged when it does not occur."""
    c = col(c)
    pos = F.instr(c, old)
    return F.when(pos > 0, F.overlay(c, F.lit(new), pos, F.lit(len(old)))).otherwise(c)


# Regex search ------------------------------------------------------------------------------


def regex_group(c: str | Column, pattern: str, group: int) -> Column:
    """Captured group of the first match, NULL (never empty text) when nothing matches."""
    c = col(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def count_occurrences(c: str | Column, needle: str) -> Column:
    """Non-overlapping occurrences of a literal, counted left to right."""
    return F.regexp_count(col(c), F.lit("\\Q" + needle + "\\E"))


def split_words(c: str | Column) -> Column:
    """Maximal runs of non-white-space characters, as an array (empty for blank text)."""
    parts = F.split(col(c), f"{_U}{WHITESPACE_CLASS}+")
    return F.filter(parts, lambda w: w != F.lit(""))


def starts_with_identifier(c: str | Column) -> Column:
    """Whether the first run of non-white-space characters is an ASCII identifier."""
    ws = WHITESPACE_CLASS
    return col(c).rlike(f"{_U}^{ws}*[A-Za-z_][A-Za-z0-9_]*({ws}|$)")


# Report formatting -------------------------------------------------------------------------


def format_money(c: str | Column, missing: str = "n/a") -> Column:
    """A double amount as text with two decimals, rounded half up from its decimal digits
    (2.675 gives '2.68'), a leading '-' when negative and no thousands separator."""
    return F.coalesce(col(c).cast("decimal(18,2)").cast("string"), F.lit(missing))


def format_percent(c: str | Column, digits: int = 2) -> Column:
    """A fraction as a percentage with fixed decimals, e.g. 0.1234 gives '12.34%'."""
    scaled = (col(c).cast("decimal(28,10)") * 100).cast(f"decimal(38,{digits})")
    return F.concat(scaled.cast("string"), F.lit("%"))


def format_us_date(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """MM/DD/YYYY with zero padding, from date parts (impossible dates kept as given)."""
    return F.format_string("%02d/%02d/%04d", col(month), col(day), col(year))


def row_hash(seed: int, columns: list[str]) -> Column:
    """64-bit hash of a row; NULLs count, unlike in the plain hash, and each seed gives another hash."""
    return F.xxhash64(F.lit(seed), *[x for c in columns for x in (F.col(c), F.col(c).isNull())])
