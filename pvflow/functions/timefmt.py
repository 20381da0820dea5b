"""Hour and day labels of event times.

The hour label keeps the literal ``:00`` so that formatting floors the time to
its hour, e.g. 10:59:59.999 becomes ``2024-03-05 10:00``.  Labels are computed
in the session time zone, which the jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label formats: the hour label floors to the hour through the literal ':00'.
HOUR_FORMAT = "yyyy-MM-dd HH:00"
DAY_FORMAT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_label(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:00' of a timestamp."""
    return F.date_format(_col(ts), HOUR_FORMAT)


def day_label(ts: Column | str) -> Column:
    """'yyyy-MM-dd' of a timestamp."""
    return F.date_format(_col(ts), DAY_FORMAT)


def hour_part(ts: Column | str) -> Column:
    """Two-digit hour 'HH' of a timestamp, the hour partition value."""
    return F.date_format(_col(ts), "HH")


def is_hour_label(label: Column | str) -> Column:
    """True when a label is exactly 'yyyy-MM-dd HH:00' and names a real hour.

    The shape is checked first, then the label must survive a strict parse and
    format back to itself (which rejects 2024-02-30 and hour 24).
    """
    lab = _col(label)
    parsed = F.try_to_timestamp(lab, F.lit("yyyy-MM-dd HH:mm"))
    ok = (
        lab.isNotNull()
        & lab.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:00$")
        & parsed.isNotNull()
        & (F.date_format(parsed, HOUR_FORMAT) == lab)
    )
    return F.coalesce(ok, F.lit(False))
