"""Column expressions over raw bytes: little-endian integers, keys, base64, base58.

All offsets are 0-based byte offsets.  A field whose end lies beyond the data
yields null instead of raising, so a truncated payload becomes a null field
that the validity checks route to quarantine.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

U64 = "decimal(20,0)"
U64_MAX = 18446744073709551615
I64_MAX = 9223372036854775807

# Bitcoin base58 alphabet, used for every address and signature text.
BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _swap_hex(h: Column, start: int, nbytes: int) -> Column:
    """Reverse byte order of ``nbytes`` bytes of hex text ``h`` from 0-based byte ``start``."""
    parts = [F.substring(h, 2 * (start + i) + 1, 2) for i in reversed(range(nbytes))]
    return F.concat(*parts)


def hex_of(data: Column | str) -> Column:
    """Upper-case hex text of a binary column; decode fields from it with ``*_hex`` helpers."""
    return F.hex(_col(data))


def u_le_hex(h: Column, length: Column, offset: int, nbytes: int) -> Column:
    """Unsigned little-endian integer of ``nbytes`` bytes at ``offset`` as DECIMAL(20,0).

    ``h`` is the hex text of the data and ``length`` its byte length, both computed
    once per row so that many fields share a single hex conversion.
    """
    value = F.conv(_swap_hex(h, offset, nbytes), 16, 10).cast(U64)
    return F.when(length >= offset + nbytes, value)


def u64_hex(h: Column, length: Column, offset: int) -> Column:
    return u_le_hex(h, length, offset, 8)


def i64_hex(h: Column, length: Column, offset: int) -> Column:
    """Signed little-endian 64-bit integer at ``offset`` as BIGINT."""
    return to_signed64(u64_hex(h, length, offset))


def to_signed64(u: Column) -> Column:
    """Two's-complement reading of an unsigned 64-bit DECIMAL(20,0) value."""
    wrapped = F.when(u > F.lit(I64_MAX), u - F.lit(str(U64_MAX + 1)).cast("decimal(21,0)")).otherwise(u)
    return wrapped.cast("bigint")


def byte_hex(h: Column, length: Column, offset: int) -> Column:
    """Unsigned byte at ``offset`` as INT."""
    return F.when(length >= offset + 1, F.conv(F.substring(h, 2 * offset + 1, 2), 16, 10).cast("int"))


def u64_at(data: Column | str, offset: int) -> Column:
    d = _col(data)
    return u64_hex(F.hex(d), F.length(d), offset)


def byte_at(data: Column | str, offset: int) -> Column:
    d = _col(data)
    return byte_hex(F.hex(d), F.length(d), offset)


def bytes_at(data: Column | str, offset: int, n: int) -> Column:
    """``n`` raw bytes from ``offset``; null when the data is shorter."""
    d = _col(data)
    return F.when(F.length(d) >= offset + n, F.substring(d, offset + 1, n))


def bytes_at_dyn(data: Column, offset: Column, n: Column | int) -> Column:
    """``n`` raw bytes from a per-row ``offset`` (0-based); null when out of range."""
    n_col = F.lit(n) if isinstance(n, int) else n
    ok = offset.isNotNull() & n_col.isNotNull() & (offset >= 0) & (n_col >= 0) & (F.length(data) >= offset + n_col)
    return F.when(ok, F.substring(data, (offset + 1).cast("int"), n_col.cast("int")))


def u_le_dyn(data: Column, offset: Column, nbytes: int) -> Column:
    """Unsigned little-endian integer at a per-row offset, DECIMAL(20,0)."""
    raw = bytes_at_dyn(data, offset, nbytes)
    return F.conv(_swap_hex(F.hex(raw), 0, nbytes), 16, 10).cast(U64)


def first_byte_is(data: Column, value: int) -> Column:
    return F.substring(data, 1, 1) == F.lit(bytes([value]))


_B64_CHARS = "A-Za-z0-9+/"
# Canonical standard base64 with required padding: a final "xx==" group must
# have zero low bits in its second character, a final "xxx=" group in its third.
STRICT_BASE64 = (
    rf"^(?:[{_B64_CHARS}]{{4}})*"
    rf"(?:[{_B64_CHARS}][AQgw]==|[{_B64_CHARS}]{{2}}[AEIMQUYcgkosw048]=)?\z"
)


def strict_base64_decode(text: Column) -> Column:
    """Decode standard base64 text, null unless it is canonical with padding.

    Spark's own decoder accepts missing padding and embedded white space; the
    event producer rejects both, so the text is validated first.
    """
    return F.when(text.rlike(STRICT_BASE64), F.try_to_binary(text, F.lit("base64")))


def b58encode_bytes(raw: bytes) -> str:
    """Base58 text of raw bytes, each leading zero byte written as '1'."""
    n = int.from_bytes(raw, "big")
    digits = []
    while n:
        n, rem = divmod(n, 58)
        digits.append(BASE58_ALPHABET[rem])
    zeros = len(raw) - len(raw.lstrip(b"\0"))
    return "1" * zeros + "".join(reversed(digits))


def b58decode_text(text: str) -> bytes:
    """Raw bytes of base58 text; used for program-id literals on the Spark driver."""
    n = 0
    for ch in text:
        n = n * 58 + BASE58_ALPHABET.index(ch)
    body = n.to_bytes((n.bit_length() + 7) // 8, "big") if n else b""
    zeros = len(text) - len(text.lstrip("1"))
    return b"\0" * zeros + body


# Ship this module's functions with the UDF itself, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(StringType())
def _b58_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else b58encode_bytes(bytes(v)))


def b58(data: Column | str) -> Column:
    """Base58 text of a binary column (Arrow-batched; nulls stay null)."""
    return _b58_udf(_col(data))


def b58_key(data: Column | str, size: int = 32) -> Column:
    """Base58 text of a key that must be exactly ``size`` bytes, else null."""
    d = _col(data)
    return F.when(F.length(d) == size, b58(d))
