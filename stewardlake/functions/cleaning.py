"""Column expressions that clean and decode the prescribing data. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    concat,
    create_map,
    lit,
    md5,
    nanvl,
    raise_error,
    split,
    substring,
    transform,
    trim,
    try_element_at,
    when,
)

# Strings treated as null in source files. 'NA' is excluded because it is Namibia's country code.
NULL_MARKERS = ("", "NULL")

# Inquiry number -> (year, period within the year). Unmapped numbers fall back to DEFAULT_PERIOD.
INQUIRY_PERIODS = {
    30: (2024, 1),
    31: (2024, 2),
    32: (2024, 3),
    33: (2025, 1),
    34: (2025, 2),
    35: (2025, 3),
    36: (2026, 1),
}
DEFAULT_PERIOD = (2026, 2)

DRUG_CLASS_LENGTH = 3
PSEUDONYM_LENGTH = 8

_ISO_DAY_WITH_OPTIONAL_TIME = r"\A(?!0000)\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?\z"


def normalize_flag(flag: Column) -> Column:
    """Return true for '1', 'Y' or a case-insensitive 'yes', and false for everything else, including null."""
    return coalesce(flag.isin("1", "Y") | flag.rlike(r"(?i)\Ayes\z"), lit(False))


def inquiry_period(
    inquiry: Column,
    periods: Mapping[int, tuple[int, int]] = INQUIRY_PERIODS,
    default: tuple[int, int] = DEFAULT_PERIOD,
) -> Column:
    """Map an inquiry number to a (year, period_seq_number) struct."""

    def to_struct(year: int, seq_number: int) -> Column:
        return F.expr(
            f"named_struct('year', {year:d}, 'period_seq_number', {seq_number:d})"
        )

    if not periods:
        return to_struct(*default)
    period_map = create_map(
        *(
            expr
            for key, period in periods.items()
            for expr in (lit(key), to_struct(*period))
        )
    )
    return coalesce(try_element_at(period_map, inquiry), to_struct(*default))


def clamp_minimum(amount: Column, minimum: float) -> Column:
    """Clamp amounts to at least `minimum`. Unlike `greatest`, this preserves nulls."""
    return when(amount < minimum, minimum).otherwise(amount)


def coerce_integer(value: Column) -> Column:
    """Cast a string or number to bigint: '3.0' becomes 3, unparseable text becomes null, and fractions fail the job."""
    as_decimal = value.try_cast("decimal(38,18)")
    as_bigint = as_decimal.try_cast("bigint")
    return (
        when(as_bigint == as_decimal, as_bigint)
        .when(nanvl(value.try_cast("double"), lit(None)).isNull(), None)
        .otherwise(
            raise_error(
                concat(lit("Not a 64-bit whole number: "), value.cast("string"))
            )
        )
    )


def drug_class(atc_code: Column) -> Column:
    """Roll up an ATC code to its drug class, e.g. 'J01CA04' to 'J01'."""
    return substring(atc_code, 1, DRUG_CLASS_LENGTH)


def pseudonymize(name: Column) -> Column:
    """Return a name's truncated MD5 hex digest. The hash is unsalted, so it is vulnerable to dictionary attacks."""
    return substring(md5(name), 1, PSEUDONYM_LENGTH)


def parse_survey_date(text: Column) -> Column:
    """Parse 'yyyy-MM-dd', optionally followed by a space or 'T' and 'HH:mm:ss', as timestamp_ntz; null if invalid."""
    return when(text.rlike(_ISO_DAY_WITH_OPTIONAL_TIME), text.try_cast("timestamp_ntz"))


def is_missing(text: Column) -> Column:
    """Check whether `text` is null or one of `NULL_MARKERS`."""
    return text.isNull() | text.isin(*NULL_MARKERS)


def parse_symptom_codes(symptom_codes: Column) -> Column:
    """Split a comma- or pipe-delimited string into distinct, trimmed, non-empty codes."""
    codes = transform(split(symptom_codes, "[,|]"), lambda code: trim(code))
    return array_remove(array_distinct(codes), "")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a timestamp_ntz literal, avoiding the system time zone shift that `lit(timestamp)` would apply."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
