"""Keyed rows: one row per key, qualifier-level merges, and cell layouts.

A wide-column row is a scalar row key plus one struct column per column
family; each struct field is a qualifier.  Loads reduce their input to one
row per key with a deterministic winner, then merge into the stored snapshot
so that families and qualifiers the load does not write keep their values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvflow.functions.cells import decode_long, decode_text, encode_long, encode_text


def latest_by_key(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per non-null ``key``: the values of the row that is largest by ``order``.

    Ties on ``order`` go to the larger values; nulls sort lowest.  The winner
    is ``max(struct(order..., values...))``, an aggregate that combines
    partially in each task, so a key reported many times never gathers its
    rows in one place.  Exact repeated rows cannot change the result.
    """
    cols = list(dict.fromkeys([*order, *values]))
    best = F.max(F.struct(*[F.col(c).alias(c) for c in cols])).alias("_best")
    reduced = df.where(F.col(key).isNotNull()).groupBy(key).agg(best)
    return reduced.select(key, *[F.col(f"_best.{v}").alias(v) for v in values])


def merge_families(
    snapshot: DataFrame,
    load: DataFrame,
    key: str,
    families: Mapping[str, T.StructType],
) -> DataFrame:
    """Upsert ``load`` into ``snapshot`` by ``key``.

    ``families`` is the target layout.  For a loaded key, every qualifier the
    load carries takes the loaded value (a loaded null included); qualifiers
    and families the load does not carry keep the stored value.  Keys only in
    the snapshot are unchanged.  Both inputs hold at most one row per key.
    """
    s = snapshot.alias("s")
    l_ = load.withColumn("_loaded", F.lit(True)).alias("l")
    joined = s.join(l_, F.col(f"s.{key}") == F.col(f"l.{key}"), "full_outer")
    loaded = F.col("l._loaded").isNotNull()
    out: list[Column] = [F.coalesce(F.col(f"l.{key}"), F.col(f"s.{key}")).alias(key)]
    load_fams = {f.name: f.dataType for f in load.schema.fields}
    for fam, struct_type in families.items():
        stored = F.col(f"s.{fam}")
        if fam not in load_fams:
            out.append(stored.alias(fam))
            continue
        written = {f.name for f in load_fams[fam].fields}
        fields = []
        for q in struct_type.fields:
            if q.name in written:
                fields.append(F.col(f"l.{fam}").getField(q.name).cast(q.dataType).alias(q.name))
            else:
                fields.append(stored.getField(q.name).alias(q.name))
        out.append(F.when(loaded, F.struct(*fields)).otherwise(stored).alias(fam))
    return joined.select(*out)


def _encoder(dtype: T.DataType):
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return encode_long
    if isinstance(dtype, T.StringType):
        return encode_text
    raise TypeError(f"no cell encoding for {dtype.simpleString()}")


def to_cells(df: DataFrame, key: str, families: Sequence[str], key_name: str = "row_key") -> DataFrame:
    """(row_key, family, qualifier, value) cells of keyed rows.

    Longs become 8 big-endian bytes, strings UTF-8; a null long is empty
    bytes and a null string the text ``null``.  A null family writes no cells.
    """
    schema = {f.name: f.dataType for f in df.schema.fields}
    cells = []
    for fam in families:
        for q in schema[fam].fields:
            value = _encoder(q.dataType)(F.col(fam).getField(q.name))
            cell = F.struct(
                F.lit(fam).alias("family"), F.lit(q.name).alias("qualifier"), value.alias("value")
            )
            cells.append(F.when(F.col(fam).isNotNull(), cell))
    arr = F.filter(F.array(*cells), lambda c: c.isNotNull())
    return df.select(F.col(key).alias(key_name), F.inline(arr))


def _decoder(dtype: T.DataType):
    if isinstance(dtype, T.LongType):
        return decode_long
    if isinstance(dtype, T.StringType):
        return decode_text
    raise TypeError(f"no cell decoding for {dtype.simpleString()}")


def from_cells(
    cells: DataFrame,
    family: str,
    layout: T.StructType,
    key_name: str = "row_key",
    version: str = "version",
) -> DataFrame:
    """One row per key with at least one cell in ``family``, decoded into a struct.

    The newest version of each (key, family, qualifier) counts.  All
    qualifiers of a key are resolved in one aggregation: for each qualifier,
    ``max_by(value, version)`` over the cells of that qualifier.  Unknown
    qualifiers are ignored; a missing cell is null.
    """
    fam_cells = cells.where(F.col("family") == family)
    newest = [
        F.max_by("value", F.when(F.col("qualifier") == q.name, F.col(version))).alias(q.name)
        for q in layout.fields
    ]
    per_key = fam_cells.groupBy(key_name).agg(*newest)
    decoded = F.struct(*[_decoder(q.dataType)(F.col(q.name)).alias(q.name) for q in layout.fields])
    return per_key.select(key_name, decoded.alias(family))
