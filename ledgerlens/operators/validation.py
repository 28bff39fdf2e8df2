"""Completeness and typing of raw invoice and line-item records.

A record is complete when no column is NULL or the empty string.  A complete
invoice is valid when both dates read as real calendar days and the amount
reads as a plain decimal; a complete line item is valid when its period end
reads as a date.  Rows that fail are kept aside with the first reason.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.text import (
    AMOUNT_TEXT_PATTERN,
    DATE_TEXT_PATTERN,
    is_missing,
    parse_amount,
    parse_date,
)
from ledgerlens.schema import MONEY, RAW_INVOICE_COLUMNS, RAW_LINE_ITEM_COLUMNS

INCOMPLETE = "incomplete"
BAD_DATE = "bad_date"
BAD_AMOUNT = "bad_amount"


def _any_missing(df: DataFrame, subset: list[str] | None = None) -> Column:
    names = list(subset) if subset else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    checks = [is_missing(F.col(f"`{n}`"), types[n]) for n in names]
    return reduce(or_, checks) if checks else F.lit(False)


def _all_present(df: DataFrame, subset: list[str] | None = None) -> Column:
    """Conjunction of plain ``IS NOT NULL`` and ``<> ''`` tests, which Parquet scans can push down."""
    names = list(subset) if subset else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    checks = []
    for n in names:
        c = F.col(f"`{n}`")
        checks.append(c.isNotNull())
        if isinstance(types[n], T.StringType):
            checks.append(c != F.lit(""))
    return reduce(and_, checks) if checks else F.lit(True)


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with no NULL or empty-string value in ``subset`` (default: every column)."""
    return df.filter(_all_present(df, subset))


def drop_incomplete_invoices(raw: DataFrame, subset: list[str] | None = None) -> DataFrame:
    return drop_incomplete(raw, subset).select(*RAW_INVOICE_COLUMNS)


def drop_incomplete_line_items(raw: DataFrame, subset: list[str] | None = None) -> DataFrame:
    return drop_incomplete(raw, subset).select(*RAW_LINE_ITEM_COLUMNS)


def conform(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and type the columns of ``schema`` from raw text records.

    Rows with a NULL or empty value in any column of ``raw`` are dropped; date
    columns read by ``parse_date``, decimal columns by ``parse_amount``, other
    types are cast with ``try_cast``; rows where any typed value fails are
    dropped.  ``conform_invoices`` and ``conform_line_items`` are this rule for
    the two input tables.
    """
    typed = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        source_type = raw.schema[field.name].dataType
        if source_type == field.dataType:
            value = c
        elif isinstance(field.dataType, T.DateType):
            value = parse_date(c)
        elif isinstance(field.dataType, T.DecimalType):
            value = parse_amount(c, field.dataType)
        else:
            value = c.try_cast(field.dataType)
        typed.append(value.alias(field.name))
    out = drop_incomplete(raw).select(*typed)
    return out.filter(reduce(and_, [F.col(f"`{f.name}`").isNotNull() for f in schema.fields]))


def _annotate_invoices(raw: DataFrame, complete: bool = False) -> DataFrame:
    """Typed columns and the first failing reason; ``complete`` says the rows
    were already filtered for completeness."""
    invoice_date = parse_date(F.col("invoice_date"))
    period_end = parse_date(F.col("period_end_date"))
    amount = parse_amount(F.col("total_amount"), MONEY)
    incomplete = F.lit(False) if complete else _any_missing(raw)
    reason = (
        F.when(incomplete, F.lit(INCOMPLETE))
        .when(invoice_date.isNull() | period_end.isNull(), F.lit(BAD_DATE))
        .when(amount.isNull(), F.lit(BAD_AMOUNT))
    )
    return raw.select(
        *[F.col(f"`{c}`") for c in raw.columns],
        invoice_date.alias("_invoice_date"),
        period_end.alias("_period_end_date"),
        amount.alias("_total_amount"),
        reason.alias("_reason"),
    )


def conform_invoices(raw: DataFrame) -> DataFrame:
    """Complete invoice rows with ``invoice_date``/``period_end_date`` as dates and
    ``total_amount`` as decimal(18,2).  Repeated rows and repeated ids all stay."""
    return (
        _annotate_invoices(drop_incomplete(raw), complete=True)
        .filter(F.col("_reason").isNull())
        .select(
            "invoice_id",
            "canonical_vendor_id",
            F.col("_invoice_date").alias("invoice_date"),
            F.col("_period_end_date").alias("period_end_date"),
            F.col("_total_amount").alias("total_amount"),
            "received_at",
        )
    )


def rejected_invoice_rows(raw: DataFrame) -> DataFrame:
    """Invoice rows that ``conform_invoices`` leaves out, unchanged, with the first reason."""
    return (
        _annotate_invoices(raw)
        .filter(F.col("_reason").isNotNull())
        .select(*RAW_INVOICE_COLUMNS, F.col("_reason").alias("reason"))
    )


def _annotate_line_items(raw: DataFrame, complete: bool = False) -> DataFrame:
    period_end = parse_date(F.col("period_end_date"))
    incomplete = F.lit(False) if complete else _any_missing(raw)
    reason = F.when(incomplete, F.lit(INCOMPLETE)).when(period_end.isNull(), F.lit(BAD_DATE))
    return raw.select(
        *[F.col(f"`{c}`") for c in raw.columns],
        period_end.alias("_period_end_date"),
        reason.alias("_reason"),
    )


def conform_line_items(raw: DataFrame) -> DataFrame:
    """Complete line items whose period end reads as a date; orphans stay."""
    return (
        _annotate_line_items(drop_incomplete(raw), complete=True)
        .filter(F.col("_reason").isNull())
        .select("line_id", "invoice_id", F.col("_period_end_date").alias("period_end_date"))
    )


def rejected_line_item_rows(raw: DataFrame) -> DataFrame:
    return (
        _annotate_line_items(raw)
        .filter(F.col("_reason").isNotNull())
        .select(*RAW_LINE_ITEM_COLUMNS, F.col("_reason").alias("reason"))
    )


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results over views named ``invoices``,
# ``line_items`` and ``spike_tiers``; the tests compare the Spark operators
# with it.

def duck_date(column: str) -> str:
    """DuckDB expression reading a date text by the rules of ``parse_date``."""
    part = f"regexp_extract({column}, '{DATE_TEXT_PATTERN}', 1)"
    iso = (
        f"lpad(split_part({part}, '-', 1), 4, '0') || '-' || "
        f"lpad(split_part({part}, '-', 2), 2, '0') || '-' || "
        f"lpad(split_part({part}, '-', 3), 2, '0')"
    )
    return f"(CASE WHEN regexp_full_match({column}, '{DATE_TEXT_PATTERN}') THEN try_cast({iso} AS DATE) END)"


def duck_amount(column: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({column}, '{AMOUNT_TEXT_PATTERN}') "
        f"THEN try_cast({column} AS DECIMAL(18,2)) END)"
    )


def _duck_missing(columns: list[str], text_columns: set[str]) -> str:
    parts = []
    for c in columns:
        parts.append(f"{c} IS NULL" + (f" OR {c} = ''" if c in text_columns else ""))
    return " OR ".join(f"({p})" for p in parts)


INVOICES_INCOMPLETE_SQL = _duck_missing(RAW_INVOICE_COLUMNS, set(RAW_INVOICE_COLUMNS[:-1]))
LINE_ITEMS_INCOMPLETE_SQL = _duck_missing(RAW_LINE_ITEM_COLUMNS, set(RAW_LINE_ITEM_COLUMNS))

INVOICE_REASON_SQL = f"""CASE
  WHEN {INVOICES_INCOMPLETE_SQL} THEN 'incomplete'
  WHEN {duck_date('invoice_date')} IS NULL OR {duck_date('period_end_date')} IS NULL THEN 'bad_date'
  WHEN {duck_amount('total_amount')} IS NULL THEN 'bad_amount'
END"""

LINE_ITEM_REASON_SQL = f"""CASE
  WHEN {LINE_ITEMS_INCOMPLETE_SQL} THEN 'incomplete'
  WHEN {duck_date('period_end_date')} IS NULL THEN 'bad_date'
END"""

# Common table expressions for the valid rows of both inputs.
_VALID_INPUTS_TEMPLATE = f"""valid_invoices AS (
  SELECT invoice_id, canonical_vendor_id,
         {duck_date('invoice_date')} AS invoice_date,
         {duck_date('period_end_date')} AS period_end_date,
         {duck_amount('total_amount')} AS total_amount,
         received_at
  FROM {{invoices_source}}
  WHERE ({INVOICE_REASON_SQL}) IS NULL
),
valid_line_items AS (
  SELECT line_id, invoice_id, {duck_date('period_end_date')} AS period_end_date
  FROM line_items
  WHERE ({LINE_ITEM_REASON_SQL}) IS NULL
)"""


VALID_INPUTS_CTES = _VALID_INPUTS_TEMPLATE.replace("{invoices_source}", "invoices")


def with_valid_inputs(*ctes: str, body: str, invoices_source: str = "invoices") -> str:
    """A full query: the valid-input CTEs (invoices read from ``invoices_source``),
    further CTEs, then ``body``."""
    extra = "".join(f",\n{c}" for c in ctes)
    valid = _VALID_INPUTS_TEMPLATE.replace("{invoices_source}", invoices_source)
    return f"WITH {valid}{extra}\n{body}"


CONFORM_INVOICES_SQL = with_valid_inputs(body="SELECT * FROM valid_invoices")
CONFORM_LINE_ITEMS_SQL = with_valid_inputs(body="SELECT * FROM valid_line_items")
DROP_INCOMPLETE_INVOICES_SQL = f"SELECT * FROM invoices WHERE NOT ({INVOICES_INCOMPLETE_SQL})"
DROP_INCOMPLETE_LINE_ITEMS_SQL = f"SELECT * FROM line_items WHERE NOT ({LINE_ITEMS_INCOMPLETE_SQL})"
REJECTED_INVOICE_ROWS_SQL = (
    f"SELECT *, {INVOICE_REASON_SQL} AS reason FROM invoices WHERE ({INVOICE_REASON_SQL}) IS NOT NULL"
)
REJECTED_LINE_ITEM_ROWS_SQL = (
    f"SELECT *, {LINE_ITEM_REASON_SQL} AS reason FROM line_items WHERE ({LINE_ITEM_REASON_SQL}) IS NOT NULL"
)
