"""Traffic-light bands and budget ratios (SQL-text builders and Columns)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from obralens import preset
from obralens.functions.text import quoted, sql_string


def upper_inclusive_sql(e: str, edges: Sequence[float], labels: Sequence[str], no_data: str) -> str:
    arms = " ".join(f"WHEN {e} <= {float(edge)!r} THEN {sql_string(label)}" for edge, label in zip(edges, labels))
    return f"CASE WHEN {e} IS NULL THEN {sql_string(no_data)} {arms} ELSE {sql_string(labels[len(edges)])} END"


def gap_band_sql(e: str, edges: Sequence[float] = preset.GAP_EDGES, labels: Sequence[str] = preset.GAP_LABELS,
                 no_data: str = preset.NO_DATA) -> str:
    return upper_inclusive_sql(e, edges, labels, no_data)


def report_band_sql(e: str, edges: Sequence[int] = preset.REPORT_EDGES, labels: Sequence[str] = preset.REPORT_LABELS,
                    no_data: str = preset.NO_DATA) -> str:
    return upper_inclusive_sql(e, edges, labels, no_data)


def cost_band_sql(e: str, edges: Sequence[float] = preset.COST_EDGES, labels: Sequence[str] = preset.COST_LABELS,
                  null_label: str | None = None) -> str:
    head = f"WHEN {e} IS NULL THEN {sql_string(null_label)} " if null_label is not None else ""
    arms = " ".join(f"WHEN {e} < {float(edge)!r} THEN {sql_string(label)}" for edge, label in zip(edges, labels))
    return f"CASE {head}{arms} ELSE {sql_string(labels[len(edges)])} END"


def budget_execution_pct_sql(spent: str, cost: str) -> str:
    return f"round(try_divide({spent}, nullif({cost}, 0.0D)) * 100.0D, 2)"


def _q(c: str | Column) -> str:
    if not isinstance(c, str):
        raise TypeError("pass a column name")
    return quoted(c)


def gap_band(c: str, edges: Sequence[float] = preset.GAP_EDGES,
             labels: Sequence[str] = preset.GAP_LABELS, no_data: str = preset.NO_DATA) -> Column:
    """Band a progress gap: <= first edge (negatives included), <= second, above."""
    return F.expr(gap_band_sql(_q(c), edges, labels, no_data))


def report_band(c: str, edges: Sequence[int] = preset.REPORT_EDGES,
                labels: Sequence[str] = preset.REPORT_LABELS, no_data: str = preset.NO_DATA) -> Column:
    """Band days since the last report: on time, lagging, stalled."""
    return F.expr(report_band_sql(_q(c), edges, labels, no_data))


def cost_band(c: str, edges: Sequence[float] = preset.COST_EDGES,
              labels: Sequence[str] = preset.COST_LABELS, null_label: str | None = None) -> Column:
    """Band a cost with strict upper edges. A null cost falls through to the
    last label unless null_label is given."""
    return F.expr(cost_band_sql(_q(c), edges, labels, null_label))


def budget_execution_pct(spent: str, cost: str) -> Column:
    """Accrued spend as a percentage of cost, rounded half away from zero to
    two decimals, uncapped; null when either is null or the cost is zero."""
    return F.expr(budget_execution_pct_sql(_q(spent), _q(cost)))
