"""Type and length rules for raw insert rows, and their coercion to the deals types.

An insert row is text as written in an INSERT statement. It conforms when
every value fits the fact table's declared column type:

  sale_id        not null; an optional '-' then ASCII digits, within bigint
  amount         null, or an optional '-', digits, optional '.' and digits,
                 whose value rounded half away from zero to 2 places is
                 below 10^10 in magnitude (NUMBER(12,2))
  sale_date      null, a real calendar date 'YYYY-MM-DD', or exactly
                 'CURRENT_DATE() - N' (N days before the UTC load date)
  strings        null, or at most the declared number of code points

All checks are built-in expressions (regex, try_cast, length), so the
validation runs inside whole-stage generated code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.dates import days_ago, utc_date
from dealflow.schemas import DECLARED_LENGTHS, MONEY

# Rule names in the order they are reported.
RULES = [
    "sale_id:null",
    "sale_id:format",
    "product:length",
    "region:length",
    "amount:format",
    "amount:range",
    "stage:length",
    "customer_name:length",
    "sale_date:format",
    "status:length",
]

# Whole-value patterns; \z (not $) so that a trailing line break never passes.
INTEGER_RE = r"^-?[0-9]+\z"
DECIMAL_RE = r"^-?[0-9]+(\.[0-9]+)?\z"
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
RELATIVE_DATE_RE = r"^CURRENT_DATE\(\) - ([0-9]+)\z"
AMOUNT_LIMIT = 10 ** 10
FIRST_DAY = "0001-01-01"  # the first day a calendar date can name


def _too_long(column: str, limit: int) -> Column:
    return F.coalesce(F.length(F.col(column)) > F.lit(limit), F.lit(False))


def parsed_sale_id() -> Column:
    raw = F.col("sale_id")
    return F.when(raw.rlike(INTEGER_RE), raw.try_cast("bigint"))


def rounded_amount() -> Column:
    """The amount rounded half away from zero to 2 places, or null if it has over 10 integer digits.

    Half-up rounding to 2 places depends only on the third decimal digit,
    so the value is cut to 3 places before the cast; digits beyond never
    change the result.
    """
    raw = F.col("amount")
    whole = F.regexp_replace(F.regexp_extract(raw, r"^-?([0-9]+)", 1), r"^0+", "")
    fraction = F.rpad(F.substring(F.regexp_extract(raw, r"\.([0-9]+)\z", 1), 1, 3), 3, "0")
    magnitude = F.concat(F.when(whole == "", F.lit("0")).otherwise(whole), F.lit("."), fraction)
    value = F.round(magnitude.try_cast("decimal(13,3)"), 2)
    signed = F.when(raw.startswith("-"), -value).otherwise(value)
    return F.when(raw.rlike(DECIMAL_RE) & (F.length(whole) <= 10), signed)


def resolved_sale_date(loaded_at: str = "loaded_at") -> Column:
    """The calendar date a raw sale_date stands for, or null when it is not valid."""
    raw = F.col("sale_date")
    iso = raw.try_cast("date")
    iso_ok = raw.rlike(ISO_DATE_RE) & (F.substring(raw, 1, 4) != "0000") & (
        F.date_format(iso, "yyyy-MM-dd") == raw)
    days = F.regexp_extract(raw, RELATIVE_DATE_RE, 1).try_cast("int")
    load_day = utc_date(loaded_at)
    rel_ok = raw.rlike(RELATIVE_DATE_RE) & days.isNotNull() & (
        days <= F.datediff(load_day, F.lit(FIRST_DAY).cast("date")))
    return F.when(iso_ok, iso).when(rel_ok, days_ago(days, load_day))


def rule_checks(loaded_at: str = "loaded_at") -> list[tuple[str, Column]]:
    lengths = DECLARED_LENGTHS["deals"]
    amount = F.col("amount")
    amount_format_ok = amount.rlike(DECIMAL_RE)
    rounded = rounded_amount()
    date_raw = F.col("sale_date")
    return [
        ("sale_id:null", F.col("sale_id").isNull()),
        ("sale_id:format", F.col("sale_id").isNotNull() & parsed_sale_id().isNull()),
        ("product:length", _too_long("product", lengths["product"])),
        ("region:length", _too_long("region", lengths["region"])),
        ("amount:format", amount.isNotNull() & ~amount_format_ok),
        ("amount:range", amount.isNotNull() & amount_format_ok & (
            rounded.isNull() | (F.abs(rounded) >= F.lit(AMOUNT_LIMIT)))),
        ("stage:length", _too_long("stage", lengths["stage"])),
        ("customer_name:length", _too_long("customer_name", lengths["customer_name"])),
        ("sale_date:format", date_raw.isNotNull() & resolved_sale_date(loaded_at).isNull()),
        ("status:length", _too_long("status", lengths["status"])),
    ]


def failing_rules(loaded_at: str = "loaded_at") -> Column:
    """The rules a raw row breaks, in rule order (empty when it conforms)."""
    flagged = F.array(*[F.when(check, F.lit(name)) for name, check in rule_checks(loaded_at)])
    return F.filter(flagged, lambda r: r.isNotNull())


def coerced_columns(loaded_at: str = "loaded_at") -> list[Column]:
    """The deals columns typed from a raw row; strings are kept exactly, and values that don't conform become null."""
    return [
        parsed_sale_id().alias("sale_id"),
        F.col("product"), F.col("region"),
        rounded_amount().try_cast(MONEY).alias("amount"),
        F.col("stage"), F.col("customer_name"),
        resolved_sale_date(loaded_at).alias("sale_date"),
        F.col("status"),
    ]


def with_rule_checks(rows: DataFrame) -> DataFrame:
    return rows.withColumn("failing_rules", failing_rules())
