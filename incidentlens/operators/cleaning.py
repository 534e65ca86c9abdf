"""The typed incident view and the row filters built on it.

``typed_incidents`` turns raw feed rows into one column per field: text
fields become trimmed keys (blank is null) with a ``has_<field>`` flag that
says whether the field was delivered, and number fields become typed values
that are null when invalid.  Analyses select only what they read, so column
pruning keeps every scan to the fields it needs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlens.functions.parsing import (
    all_null,
    key,
    present,
    trimmed,
    valid_decimal,
    valid_int,
)
from incidentlens.schema import FIELDS, HEADER_COUNTRY, LOSS_TYPE, TEXT_FIELDS

INTEGER_FIELDS = ("year", "affected_users", "resolution_hours")
DECIMAL_FIELDS = ("financial_loss",)
NUMBER_FIELDS = ("year", "financial_loss", "affected_users", "resolution_hours")


def typed_incidents(rows: DataFrame) -> DataFrame:
    """Raw feed rows as typed columns.

    Columns: the row identifiers and ``extra_fields`` when present in ``rows``, ``is_header``,
    ``is_empty``, each text field as a key plus ``has_<field>``, the
    integers ``year``, ``affected_users`` and ``resolution_hours``, the
    decimal ``financial_loss``, ``resolution_hours_decimal`` (hours read as
    a decimal, so ``1.5`` is valid), ``has_<number>`` for each number, and
    ``raw_<field>`` holding each field exactly as stored.
    """
    if is_typed(rows):
        return rows
    passthrough = [c for c in ("row_id", "file_id", "line_no", "ingested_at", "extra_fields") if c in rows.columns]
    # Trim every field once; the typed columns below reuse the trimmed value
    # (the optimizer keeps this projection rather than repeat the trimming).
    staged = rows.select(*passthrough, *FIELDS, *[trimmed(name).alias(f"_t_{name}") for name in FIELDS])
    cols: list[Column] = [F.col(c) for c in passthrough]
    cols.append(F.coalesce(F.col("_t_country") == F.lit(HEADER_COUNTRY), F.lit(False)).alias("is_header"))
    cols.append(all_null(FIELDS).alias("is_empty"))
    for name in TEXT_FIELDS:
        cols.append(key(f"_t_{name}", already_trimmed=True).alias(name))
        cols.append(present(name).alias(f"has_{name}"))
    for name in INTEGER_FIELDS:
        cols.append(valid_int(f"_t_{name}", already_trimmed=True).alias(name))
    cols.append(valid_decimal("_t_financial_loss", already_trimmed=True).alias("financial_loss"))
    # Hours are nearly always whole: the cheap integer parse answers first.
    hours_decimal = F.coalesce(
        valid_int("_t_resolution_hours", already_trimmed=True).cast(LOSS_TYPE),
        valid_decimal("_t_resolution_hours", already_trimmed=True),
    )
    cols.append(hours_decimal.alias("resolution_hours_decimal"))
    for name in NUMBER_FIELDS:
        cols.append(present(name).alias(f"has_{name}"))
    for name in FIELDS:
        cols.append(F.col(name).alias(f"raw_{name}"))
    return staged.select(*cols)


def is_typed(df: DataFrame) -> bool:
    """True when ``df`` already went through :func:`typed_incidents`."""
    return "is_header" in df.columns


def raw_field(df: DataFrame, name: str) -> Column:
    """A field exactly as stored, from raw or typed rows."""
    return F.col(f"raw_{name}") if is_typed(df) else F.col(name)


def drop_header_rows(df: DataFrame, column: str = "is_header") -> DataFrame:
    """Removes repeated header rows (flagged by :func:`typed_incidents`)."""
    return df.filter(~F.col(column))


def require(df: DataFrame, text: Iterable[str] = (), numbers: Iterable[str] = ()) -> DataFrame:
    """Keeps rows that delivered every listed text field and hold a valid value
    in every listed number field."""
    cond = F.lit(True)
    for name in text:
        cond = cond & F.col(f"has_{name}")
    for name in numbers:
        # The raw-field check is pushed into the scan; the typed one follows.
        flag = "has_resolution_hours" if name == "resolution_hours_decimal" else f"has_{name}"
        if flag in df.columns:
            cond = cond & F.col(flag)
        cond = cond & F.col(name).isNotNull()
    return df.filter(cond)


def usable(rows: DataFrame, text: Iterable[str] = (), numbers: Iterable[str] = ()) -> DataFrame:
    """Typed, header-free rows with the listed fields present and valid."""
    return require(drop_header_rows(typed_incidents(rows)), text, numbers)


def require_min_fields(df: DataFrame, k: int, fields=FIELDS) -> DataFrame:
    """Keeps rows with at least ``k`` leading fields delivered.

    Short rows lose their trailing fields, so the ``k``-th field being
    present means the first ``k`` were delivered.
    """
    return df.filter(F.col(fields[k - 1]).isNotNull())


def fail_on_malformed(df: DataFrame, columns: dict[str, Column], message: str) -> DataFrame:
    """Replaces each listed column by its typed value, stopping the job on
    the first row where the value is missing or invalid."""
    out = df
    for name, typed in columns.items():
        out = out.withColumn(
            name,
            F.coalesce(typed, F.raise_error(F.concat(F.lit(f"{message}: {name}="), F.coalesce(F.col(name).cast("string"), F.lit("null"))))),
        )
    return out


def match_cells(rows: DataFrame, value: str, columns=FIELDS, array_column: str | None = "extra_fields") -> DataFrame:
    """One output row per cell equal to ``value`` (exact, case-sensitive).

    A row with two matching cells gives two rows.  Cells are the listed
    columns plus every element of ``array_column``.
    """
    cells = F.concat(F.array(*[F.col(c) for c in columns]), F.coalesce(F.col(array_column), F.array().cast("array<string>"))) if array_column else F.array(*[F.col(c) for c in columns])
    return rows.select(F.explode(F.filter(cells, lambda c: c == F.lit(value))).alias("value"))


def count_matching_cells(columns: Iterable[str], value: str, array_column: str | None = None) -> Column:
    """Per row, how many cells equal ``value``; null cells never match."""
    total = F.lit(0)
    for c in columns:
        total = total + F.when(F.col(c) == F.lit(value), 1).otherwise(0)
    if array_column:
        total = total + F.coalesce(F.size(F.filter(F.col(array_column), lambda x: x == F.lit(value))), F.lit(0))
    return total
