"""Text expressions: unsigned-integer parsing, log-line scans, identifier classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dexlake.functions.binary import BASE58_ALPHABET, U64, U64_MAX


def parse_u64(text: Column) -> Column:
    """Parse text as an unsigned 64-bit integer: digits with an optional leading '+'.

    No white space, no sign other than '+', value at most 2^64-1; anything else
    is null.  Leading zeros are allowed, so the digits are stripped of them
    before the range check.
    """
    digits = F.regexp_replace(text, r"^\+", "")
    stripped = F.regexp_replace(digits, r"^0+", "")
    value = F.when(stripped == "", F.lit(0).cast(U64)).otherwise(stripped.try_cast(U64))
    ok = text.rlike(r"^\+?[0-9]+\z") & (F.length(stripped) <= 20)
    return F.when(ok & (value <= F.lit(str(U64_MAX)).cast(U64)), value)


def strict_json(text: str) -> Column:
    """The JSON value of a text column, null if the text has anything after it.

    Spark's parser stops behind the first value.  Here the value stands inside
    an object with a field after it, which is reached only if nothing is left over.
    """
    inside = f"""concat('{{"value":', {text}, ',"ends_here":true}}')"""
    parsed = F.expr(f"try_variant_get(try_parse_json({inside}), '$', 'struct<value:variant,ends_here:boolean>')")
    return F.when(parsed["ends_here"], parsed["value"])


def simple_lower(text: Column) -> Column:
    """Lower case character by character, whatever stands next to it."""
    plain = F.replace(text, F.lit("\u0130"), F.lit("i"))
    return F.array_join(F.transform(F.split(plain, ""), F.lower), "")


def first_match(lines: Column, mapper) -> Column:
    """First non-null value of ``mapper(line)`` over an array of lines, in order."""
    return F.get(F.filter(F.transform(lines, mapper), lambda v: v.isNotNull()), 0)


def first_line(lines: Column, predicate) -> Column:
    """First line satisfying ``predicate``; null when none."""
    return F.get(F.filter(lines, predicate), 0)


def any_line(lines: Column, predicate) -> Column:
    return F.exists(lines, predicate)


def trim_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


_ALNUM = r"^[A-Za-z0-9]*\z"
_BASE58 = "^[" + BASE58_ALPHABET + r"]*\z"


def identifier_classes(identifier: Column) -> Column:
    """Address / symbol / name confidence of a lookup identifier.

    The identifier is trimmed of outer white space and measured in UTF-8 bytes:
    address High when 32..44 bytes of base58; symbol when ASCII alphanumeric of at
    most 10 bytes, High up to 6 else Medium (the empty string is a High symbol);
    name when non-empty, High with any non-alphanumeric character, Medium above
    10 bytes, else Low.  Returns a struct (address, symbol, name) of nullable text.
    """
    s = trim_space(identifier)
    n = F.octet_length(s)
    alnum = s.rlike(_ALNUM)
    address = F.when((n >= 32) & (n <= 44) & s.rlike(_BASE58), F.lit("High"))
    symbol = F.when(alnum & (n <= 10), F.when(n <= 6, F.lit("High")).otherwise(F.lit("Medium")))
    name = F.when(
        n > 0,
        F.when(~alnum, F.lit("High")).when(n > 10, F.lit("Medium")).otherwise(F.lit("Low")),
    )
    return F.struct(s.alias("trimmed"), address.alias("address"), symbol.alias("symbol"), name.alias("name"))
