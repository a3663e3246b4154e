"""Cleaning and parsing expressions for raw text exports.

Every function maps Columns to a Column built from Spark's own expressions, so
it runs inside whole-stage code generation with no Python in the data path.

Two parse modes exist, mirroring how the jobs treat bad values:

* ``try_*`` / ``clean_numeric`` give NULL for text that does not parse; the
  fact job rejects such rows.
* ``strict`` parses fail the job with an error naming the column; dimension
  jobs use them, so a malformed export stops the refresh before anything is
  written. Strictness is built into the expression, so it does not depend on
  the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by the numeric cleaner: digits, the decimal point and the minus sign.
NUMERIC_KEEP = "[^0-9.-]"
# Characters kept by the unit stripper: digits and the decimal point.
UNIT_KEEP = "[^0-9.]"
# Characters removed from brand keys: anything that is not an ASCII letter or digit.
ALNUM_DROP = "[^A-Za-z0-9]"

# Exact money arithmetic: the decimals of amounts, quantity times price, and percentages.
# The first three hold nearly all numbers, the others those with up to ten decimals.
COMMON = MONEY, GROSS, PERCENT = "decimal(20,4)", "decimal(22,4)", "decimal(10,4)"
FINE = "decimal(18,10)", "decimal(19,10)", "decimal(13,10)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict(raw: Column | str, parsed: Column, what: str) -> Column:
    """Return ``parsed``, failing the job where ``raw`` is non-null but ``parsed`` is null."""
    raw = _col(raw)
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit(f"invalid {what}: '"), raw, F.lit("'")))).otherwise(parsed)


def trim_text(c: Column | str) -> Column:
    """Remove leading and trailing spaces (U+0020 only; tabs are kept)."""
    return F.trim(_col(c))


def normalize_code(c: Column | str) -> Column:
    """Trim spaces and lower-case: ``' CE'`` gives ``'ce'``."""
    return F.lower(F.trim(_col(c)))


def normalize_key_alnum(c: Column | str) -> Column:
    """Trim, drop every character other than ASCII letters and digits, lower-case: ``'VOLT@'`` gives ``'volt'``."""
    return F.lower(F.regexp_replace(F.trim(_col(c)), ALNUM_DROP, ""))


def normalize_upper(c: Column | str) -> Column:
    """Trim spaces and upper-case: ``'friday'`` gives ``'FRIDAY'``."""
    return F.upper(F.trim(_col(c)))


def parse_date_dmy(c: Column | str, fail_on_error: bool = True) -> Column:
    """Parse ``dd-MM-yyyy`` text to a date; invalid text fails the job unless ``fail_on_error`` is False."""
    parsed = F.try_to_date(_col(c), "dd-MM-yyyy")
    return strict(c, parsed, "day-month-year date") if fail_on_error else parsed


def parse_date_iso(c: Column | str, fail_on_error: bool = True) -> Column:
    """Parse ISO ``yyyy-MM-dd`` text to a date (Spark's date cast); invalid text fails the job unless ``fail_on_error`` is False."""
    parsed = _col(c).try_cast("date")
    return strict(c, parsed, "ISO date") if fail_on_error else parsed


# An optionally signed run of digits: the only text an integer column accepts.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def int_from_text(text: Column) -> Column:
    """Integer from already trimmed text; NULL unless the text is an optionally signed run of digits.

    Checking the pattern first keeps non-numbers off the cast's failure path.
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def try_cast_int(c: Column | str) -> Column:
    """Text to int, surrounding spaces allowed: ``' 2 '`` gives 2, ``'-1'`` gives -1; ``'2.0'`` and ``'Two'`` give NULL."""
    return int_from_text(F.trim(_col(c)))


def cast_int_strict(c: Column | str) -> Column:
    """Text to int like ``try_cast_int``, but a non-null value that is not an integer fails the job."""
    return strict(c, try_cast_int(c), "integer")


def strip_unit(c: Column | str) -> Column:
    """Keep digits and '.', then parse strictly as double: ``'305g'`` 305, ``'1.2kg'`` 1.2, ``'-5g'`` 5."""
    return strict(c, F.regexp_replace(_col(c), UNIT_KEEP, "").try_cast("double"), "number with unit")


def decimal_comma(c: Column | str) -> Column:
    """Read a decimal comma, then parse strictly as double: ``'22,2'`` gives 22.2."""
    return strict(c, F.translate(_col(c), ",", ".").try_cast("double"), "decimal-comma number")


def numeric_text(c: Column | str) -> Column:
    """Keep only digits, '.' and '-': ``'$1,234.50'`` gives ``'1234.50'``."""
    return F.regexp_replace(_col(c), NUMERIC_KEEP, "")


def percent_text(c: Column | str) -> Column:
    """Remove '%', then keep only digits, '.' and '-'."""
    return numeric_text(F.regexp_replace(_col(c), "%", ""))


def clean_numeric(c: Column | str, dtype: str = "double") -> Column:
    """Keep digits, '.' and '-', then parse; NULL when that fails: ``'$864'`` 864, ``'$1,234.50'`` 1234.5, ``'N/A'`` NULL."""
    return numeric_text(c).try_cast(dtype)


def _fits(text: Column, dtype: str) -> Column:
    """Whether the DECIMAL type holds the number exactly as written."""
    return F.coalesce(text.try_cast(dtype) == text.try_cast("decimal(38,14)"), F.lit(False))


def fraction_from_percent_text(text: Column, dtype: str = "double") -> Column:
    """Cleaned percent text divided by 100, exactly (``'10'`` gives 0.1)."""
    fraction = text.try_cast(PERCENT) * F.lit(0.01).cast("decimal(2,2)")
    if dtype.startswith("decimal"):
        return fraction
    return F.when(_fits(text, PERCENT), fraction.cast(dtype)).otherwise((text.try_cast("double") / 100).cast(dtype))


def percent_to_fraction(c: Column | str, dtype: str = "double") -> Column:
    """Remove '%', clean as ``clean_numeric`` and divide by 100: ``'10%'`` 0.1, ``'0.1'`` 0.001."""
    return fraction_from_percent_text(percent_text(c), dtype)


def _exact_total(quantity: Column, price_text: Column, percent_text_: Column, tax_text: Column, types: tuple[str, str, str]) -> Column:
    """The exact line total rounded to cents, or NULL where a number does not fit ``types``."""
    money, gross_type, percent = types
    discount = percent_text_.try_cast(percent) * F.lit(0.01).cast("decimal(2,2)")
    gross = (quantity.cast("decimal(10,0)") * price_text.try_cast(money)).try_cast(gross_type)
    total = F.round(gross * (F.lit(1) - discount) + tax_text.try_cast(money), 2).cast("decimal(38,2)")
    return F.when(_fits(price_text, money) & _fits(percent_text_, percent) & _fits(tax_text, money), total)


def rough_line_total(quantity: Column, price_text: Column, percent_text_: Column, tax_text: Column) -> Column:
    """The line total as a DOUBLE, for numbers beyond every DECIMAL type."""
    fraction = percent_text_.try_cast("double") / 100
    return F.round(quantity * price_text.try_cast("double") * (1 - fraction) + tax_text.try_cast("double"), 2)


def line_total_from_texts(quantity: Column, price_text: Column, percent_text_: Column, tax_text: Column) -> Column:
    """Line total from an integer quantity and cleaned price, percent and tax texts.

    Exact for numbers with up to ten decimals; larger numbers and finer ones are
    multiplied as doubles. NULL from 10**36 on, which ``rough_line_total`` still gives.
    """
    texts = (quantity, price_text, percent_text_, tax_text)
    return F.coalesce(_exact_total(*texts, COMMON), _exact_total(*texts, FINE), rough_line_total(*texts).try_cast("decimal(38,2)"))


def line_total(quantity: Column, unit_price_text: Column, discount_text: Column, tax_text: Column) -> Column:
    """``quantity * unit_price * (1 - discount) + tax`` from the raw texts, rounded half-up to cents.

    The arithmetic is exact: amounts are parsed as DECIMAL(20,4) and the
    discount as a DECIMAL fraction, so rounding happens once, on the exact value.
    The result is a DECIMAL(…,2); callers cast it for output.
    """
    return line_total_from_texts(quantity, numeric_text(unit_price_text), percent_text(discount_text), numeric_text(tax_text))
