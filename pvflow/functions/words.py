"""Word tokenisation for word counts.

A line is lower-cased with the JVM's full Unicode case mapping (so the Kelvin
sign becomes 'k'), then split at every run of characters other than ASCII
letters, digits and underscore.  Empty pieces are dropped by the caller.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of words: any run outside ASCII [a-z0-9_] once the line is lower-cased.
WORD_SEPARATOR = r"[^a-z0-9_]+"


def words(line: Column | str) -> Column:
    """Array of pieces of a line; may contain empty strings at the ends."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(F.lower(c), WORD_SEPARATOR)
