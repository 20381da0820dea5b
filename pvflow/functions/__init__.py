"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from pvflow.functions.timefmt import DAY_FORMAT, HOUR_FORMAT, day_label, hour_label, hour_part, is_hour_label
from pvflow.functions.keys import row_key, triple_key
from pvflow.functions.cells import decode_long, decode_text, encode_long, encode_text
from pvflow.functions.words import words

__all__ = [
    "DAY_FORMAT", "HOUR_FORMAT", "day_label", "hour_label", "hour_part", "is_hour_label",
    "row_key", "triple_key", "decode_long", "decode_text", "encode_long", "encode_text", "words",
]
