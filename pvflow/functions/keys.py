"""Row keys of the install lookup.

The key is the lower-case hex MD5 of the UTF-8 concatenation of the parts with
no separator; null parts are skipped (``concat_ws`` semantics), so all-null
parts hash the empty string.  Parts are used exactly as stored.  Without a
separator, ('1', '23', p) and ('12', '3', p) share a key; a separator can be
passed for new tables where that collision is unwanted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key parts of an install report, in key order.
INSTALL_KEY_PARTS = ("user_id", "device_id", "package_name")


def triple_key(*parts: Column | str, sep: str = "") -> Column:
    """Concatenation of the key parts, nulls skipped."""
    return F.concat_ws(sep, *[F.col(p) if isinstance(p, str) else p for p in parts])


def row_key(*parts: Column | str, sep: str = "") -> Column:
    """Lower-case 32-character hex MD5 of the joined parts."""
    if not parts:
        parts = INSTALL_KEY_PARTS
    return F.md5(triple_key(*parts, sep=sep))
