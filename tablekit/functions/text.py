"""Text parsing on the JVM: fields, whitespace tokens and numbers.

These are plain Spark expressions, so they stay inside whole-stage code
generation instead of running Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters that are not Unicode white space
# (Java's \s under the UNICODE_CHARACTER_CLASS flag: space, tab, newline, the
# other ASCII controls \x0b \x0c \r, and Unicode spaces such as U+00A0, U+2028).
TOKEN_PATTERN = r"(?U)\S+"

# A number is an optional sign, digits with an optional fraction (or a fraction
# alone), and an optional exponent. "nan", "inf", "1_0", "12,50" and "1d" are not.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

_NUMBER_FULL = r"^(?:" + NUMBER_PATTERN + r")\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quote_regex(literal: str) -> str:
    """Java regex that matches ``literal`` verbatim."""
    return r"\Q" + literal.replace(r"\E", r"\E\\E\Q") + r"\E"


def split_field(c: str | Column, sep: str, index: int, strict: bool = True) -> Column:
    """Field ``index`` (0-based) after splitting on every occurrence of ``sep``.

    No quoting rules and no trimming: empty fields are kept. A line with too
    few fields fails the query when ``strict``; otherwise it gives NULL.
    """
    parts = F.split(_col(c), _quote_regex(sep), -1)
    field = F.get(parts, index)
    if not strict:
        return field
    return F.when(F.size(parts) > index, field).otherwise(
        F.raise_error(F.concat(F.lit(f"line has no field {index}: "), F.coalesce(_col(c), F.lit("NULL"))))
    )


def tokenize(c: str | Column, skip: int = 0) -> Column:
    """Whitespace tokens of a string, in order, with the first ``skip`` dropped.

    Tokens end at Unicode white space. There are no empty tokens, a blank string gives [].
    """
    tokens = F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)
    if skip <= 0:
        return tokens
    return F.slice(tokens, skip + 1, F.greatest(F.size(tokens) - skip, F.lit(0)))


def is_number(c: str | Column) -> Column:
    """True when the whole string is a number in the sense of NUMBER_PATTERN."""
    return _col(c).rlike(_NUMBER_FULL)


def parse_number(c: str | Column, strict: bool = True) -> Column:
    """The string read as a double.

    Strict: anything that is not a number fails the query with its text.
    Lenient: NULL instead. A NULL input gives NULL either way.
    """
    col = _col(c)
    value = F.when(is_number(col), col.cast("double"))
    if not strict:
        return value
    return F.when(col.isNull() | is_number(col), value).otherwise(
        F.raise_error(F.concat(F.lit("not a number: "), col))
    )


def sum_numbers(c: str | Column, strict: bool = False) -> Column:
    """Sum of the whitespace-separated numbers of a line, added left to right.

    A blank line gives 0.0. A token that is not a number fails the query when
    ``strict``; otherwise the line's total is NULL.
    """
    col = _col(c)
    tokens = tokenize(col)
    total = F.aggregate(tokens, F.lit(0.0).cast("double"), lambda acc, t: acc + t.cast("double"))
    readable = F.forall(tokens, lambda t: t.rlike(_NUMBER_FULL))
    if not strict:
        return F.when(readable, total)
    return F.when(col.isNull() | readable, total).otherwise(
        F.raise_error(F.concat(F.lit("line holds a token that is not a number: "), col))
    )
