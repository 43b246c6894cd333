"""Replay phases: a small configuration table turned into column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def phase_rows(phases: DataFrame) -> list:
    """The replay phases in time order: a configuration table with one row per period of the calendar."""
    rows = phases.select("phase", "start_date", "end_date", "adjust_seasonality",
                         "emit_new_customers").collect()
    return sorted(rows, key=lambda r: (r["start_date"], r["phase"]))


def phase_columns(rows: list, date: Column) -> dict[str, Column]:
    """Phase name, position, end date and flags of the phase containing ``date``.

    The phases become CASE expressions, so assigning a line to its phase needs
    no join and stays in generated code.
    """
    cols = {"phase": None, "phase_order": None, "end_date": None,
            "adjust_seasonality": None, "emit_new_customers": None}
    for i, r in enumerate(rows, start=1):
        inside = (date >= F.lit(r["start_date"])) & (date <= F.lit(r["end_date"]))
        values = {"phase": F.lit(r["phase"]), "phase_order": F.lit(i),
                  "end_date": F.lit(r["end_date"]),
                  "adjust_seasonality": F.lit(bool(r["adjust_seasonality"])),
                  "emit_new_customers": F.lit(bool(r["emit_new_customers"]))}
        for k, v in values.items():
            cols[k] = F.when(inside, v) if cols[k] is None else cols[k].when(inside, v)
    return cols
