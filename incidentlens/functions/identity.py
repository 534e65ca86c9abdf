"""Compact identities of stored records.

Grouping repeated records on all ten text fields (and the extra fields)
would shuffle every field of every row.  Instead a record is identified by
two independent 64-bit hashes of its stored values: 128 bits, so even
10^12 distinct records collide with probability below 10^-14.  A bitmask
of null fields is hashed along, so null never equals an empty string or
any other value, and a null list differs from an empty one.  List elements
are marked before hashing, since a hash skips nulls wherever they stand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from incidentlens.schema import FIELDS


def _marked(element: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), element), F.lit(""))


def _parts(fields: Sequence[str], array_field: str | None) -> list[Column]:
    mask = F.lit(0)
    for i, c in enumerate(fields):
        mask = mask + F.when(F.col(c).isNull(), 1 << i).otherwise(0)
    parts = [F.coalesce(F.col(c), F.lit("")) for c in fields]
    if array_field:
        mask = mask + F.when(F.col(array_field).isNull(), 1 << len(fields)).otherwise(0)
        parts += [F.coalesce(F.size(array_field), F.lit(-1)), F.coalesce(F.transform(array_field, _marked), F.array().cast("array<string>"))]
    return [*parts, mask]


def record_identity(fields: Sequence[str] = FIELDS, array_field: str | None = None) -> tuple[Column, Column]:
    """(h1, h2): two independent 64-bit hashes of the record's stored values."""
    parts = _parts(fields, array_field)
    return F.xxhash64(*parts).alias("_h1"), F.xxhash64(F.lit("second-hash"), *parts).alias("_h2")
