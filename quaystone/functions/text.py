"""Text and number rules applied when data is staged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; a null part counts as ''."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "),
                    F.coalesce(_col(last), F.lit("")))


# Decimal notation only: casts also read '12d', '0x1p3' and blanks around a number.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_number(text: Column | str, to: str) -> Column:
    """Whether a text is a number in decimal notation that the type ``to`` holds."""
    pattern = WHOLE_NUMBER if to in ("tinyint", "smallint", "int", "bigint") else NUMBER
    return _col(text).rlike(pattern) & _col(text).try_cast(to).isNotNull()


def cast_text_to_number(text: Column | str, to: str, strict: bool = True) -> Column:
    """Text to a number type; '' and null give null. Other text that is no number
    fails the query, or gives null without ``strict``."""
    raw = _col(text)
    bad = F.raise_error(F.concat(F.lit(f"not a {to}: "), raw)) if strict else F.lit(None)
    return F.when(raw.isNull() | (raw == ""), None).when(is_number(raw, to), raw.try_cast(to)).otherwise(bad.cast(to))


def round_to_whole_decimal(value: Column | str) -> Column:
    """Round half away from zero to ``decimal(18,0)`` (152.5 -> 153,
    -73.5 -> -74); null stays null."""
    return _col(value).cast("decimal(18,0)")


def truncate_utf8_bytes(text: Column | str, max_bytes: int = 256) -> Column:
    """Cut a string to its longest prefix of whole characters that fits in
    ``max_bytes`` UTF-8 bytes. A byte prefix is valid UTF-8 exactly when it
    ends on a character boundary, and a character has at most four bytes, so
    the first valid prefix among lengths n, n-1, n-2, n-3 is the answer."""
    s = _col(text)
    raw = F.encode(s, "UTF-8")
    candidates = [
        F.try_validate_utf8(F.substring(raw, 1, max_bytes - k).cast("string"))
        for k in range(4)
    ]
    return F.when(F.octet_length(s) <= max_bytes, s).otherwise(F.coalesce(*candidates))


def number_text(value: Column | str) -> Column:
    """Text of a double as a JSON log writes it: a whole number keeps one
    decimal place ('1707403622333.0'), other values their shortest form."""
    v = _col(value)
    whole = (v == F.floor(v)) & (F.abs(v) < F.lit(9.0e15))
    return F.when(whole, F.concat(v.cast("bigint").cast("string"), F.lit(".0"))).otherwise(
        v.cast("string"))
