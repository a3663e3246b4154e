"""Order dates whose stored silver lines are about to change, noted until gold has been corrected.

They are noted before silver changes, so a run that stops halfway is completed by the next one.
"""

from __future__ import annotations

DAYS_TO_CORRECT = ("gold", "days_to_correct")


def note_days(store, days: list) -> None:
    """Add order dates to those that gold must correct."""
    store.overwrite(store.spark.createDataFrame([(d,) for d in {*days, *noted_days(store)}], "order_date date"), *DAYS_TO_CORRECT)


def noted_days(store) -> list:
    return [r[0] for r in store.read(*DAYS_TO_CORRECT).collect()] if store.exists(*DAYS_TO_CORRECT) else []


def forget_days(store) -> None:
    """Called once gold has been corrected for all noted days."""
    if noted_days(store):
        store.overwrite(store.spark.createDataFrame([], "order_date date"), *DAYS_TO_CORRECT)
