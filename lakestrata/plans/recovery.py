"""Wins back order lines that silver rejects because their quantity is written as a word.

The repaired lines enter silver as if they had landed with a number. To see
which version of a line wins, all landed versions of the keys concerned are
compared again by their raw texts. Repaired lines leave the quarantine table,
and gold is corrected for the order dates that changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.functions import try_cast_int
from lakestrata.operators.joins import hashed
from lakestrata.plans import gold, silver
from lakestrata.plans.corrections import forget_days, noted_days

QUARANTINE = ("silver", "order_items_quarantine")
RECOVERED = ("silver", "recovered_lines")
#: Quantities written as words.
WORDS = {"one": 1, "two": 2, "three": 3, "four": 4, "five": 5, "six": 6, "seven": 7, "eight": 8, "nine": 9, "ten": 10, "a pair": 2}
_VERSION = [*silver.ORDER_KEY, "landed_at", "landing_file"]


def repaired_quantity(quantity: Column) -> Column:
    """The number as text where ``quantity`` is a word of ``WORDS`` or a whole number with only zeros after its point, else NULL."""
    word = F.lower(F.trim(quantity))
    numbers = F.create_map(*(F.lit(x) for word, n in WORDS.items() for x in (word, str(n))))
    return F.coalesce(numbers[word], F.nullif(F.regexp_extract(word, r"^([+-]?[0-9]+)\.0+$", 1), F.lit("")))


def _with_repairs(raw: DataFrame) -> DataFrame:
    """``raw`` with ``repaired``, the quantity to read."""
    return raw.withColumn("repaired", F.coalesce(repaired_quantity(F.col("quantity")), "quantity"))


def recover_lines(store, raw: DataFrame, dimensions: tuple[DataFrame, DataFrame, DataFrame], dates: DataFrame) -> tuple[int, int]:
    """Repair quarantined lines and merge them into silver and gold; returns how many were repaired and how many remain.

    ``raw`` holds all landed lines. The quarantine is cleared last, so a run that stops
    halfway is completed by the next, and running it once more changes nothing.
    """
    reason = silver.reject_reason("repaired")
    repairable = store.stage(
        _with_repairs(store.read(*QUARANTINE)).filter(reason.isNull()).select(*silver.ORDER_KEY).distinct(), "silver", "repairable_keys"
    )
    versions = _with_repairs(raw.join(hashed(repairable), on=silver.ORDER_KEY, how="left_semi"))
    # Silver already holds the winners whose delivered quantity is a number.
    winners = silver.latest_versions(silver.parse_order_lines(versions, "repaired")).filter(try_cast_int("raw_quantity").isNull())
    lines = store.stage(silver.enrich_lines(winners, *dimensions, keys_from=raw).select(*silver.SILVER_LINE_COLUMNS), "silver", "repaired_lines")
    silver.replace_lines(store, lines)
    known = lines.select(*_VERSION)
    store.overwrite(known.union(store.read(*RECOVERED)).distinct() if store.exists(*RECOVERED) else known, *RECOVERED)
    gold.refresh_gold(store, store.read(*silver.SILVER_LINES_TABLE), dates, noted_days(store))
    forget_days(store)

    before = store.read(*QUARANTINE).count()
    store.rewrite(*QUARANTINE, lambda lines: _with_repairs(lines).filter(reason.isNotNull()).select(*lines.columns))
    remaining = store.read(*QUARANTINE).count()
    return before - remaining, remaining


def silver_with_recovered(store) -> DataFrame:
    """Silver order lines with ``recovered``, whether the line is a repaired one."""
    marked = hashed(store.read(*RECOVERED)).withColumn("recovered", F.lit(True))
    lines = store.read(*silver.SILVER_LINES_TABLE).select(*silver.SILVER_LINE_COLUMNS)
    return lines.join(marked, on=_VERSION, how="left").select(*silver.SILVER_LINE_COLUMNS, F.coalesce("recovered", F.lit(False)).alias("recovered"))
