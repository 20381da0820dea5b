"""Byte encoding of wide-column cells.

Longs are 8 bytes big-endian two's complement, strings their UTF-8 bytes.
A null string is stored as the 4-byte text ``null`` and a null long as empty
bytes, which is how the wide-column store's SQL connector writes them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the store writes for a null string cell.
NULL_TEXT = "null"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_long(value: Column | str) -> Column:
    """8-byte big-endian two's complement; null gives empty bytes."""
    v = _col(value).cast("long")
    return F.when(v.isNull(), F.expr("X''")).otherwise(F.unhex(F.lpad(F.hex(v), 16, "0")))


def encode_text(value: Column | str, null_text: str = NULL_TEXT) -> Column:
    """UTF-8 bytes; null gives the bytes of ``null_text``."""
    return F.encode(F.coalesce(_col(value).cast("string"), F.lit(null_text)), "UTF-8")


def decode_long(value: Column | str) -> Column:
    """Signed 8-byte big-endian long; any other length (or null) gives null."""
    b = _col(value)
    return F.when(F.length(b) == 8, F.conv(F.hex(b), 16, -10).cast("long"))


def decode_text(value: Column | str, null_text: str = NULL_TEXT) -> Column:
    """UTF-8 text, with the stored null text read back as null."""
    s = F.decode(_col(value), "UTF-8")
    return F.when(s != F.lit(null_text), s)
