"""Status bands (green, amber, red) and benchmark grades for KPI values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_

# Band colours as hex codes.
COLORS = {"green": "#2D6A4F", "amber": "#C9A84C", "red": "#8B1A1A"}

# Band rules per KPI: (band, comparison, threshold), first match wins, anything else is red.
BAND_RULES: dict[str, list[tuple[str, str, float]]] = {
    "net_pnl": [("green", ">=", 0)],
    "win_rate": [("green", ">=", 0.55), ("amber", ">=", 0.45)],
    "avg_trade_r": [("green", ">=", 0.3), ("amber", ">=", 0)],
    "weekday_pnl": [("green", ">", 0), ("amber", "==", 0)],
    "recovery_factor": [("green", ">=", 3), ("amber", ">=", 1)],
    "expectancy_r": [("green", ">", 0)],
    "profit_factor": [("green", ">=", 1.5), ("amber", ">=", 1)],
    "sharpe": [("green", ">=", 2), ("amber", ">=", 1)],
    "calmar": [("green", ">=", 3), ("amber", ">=", 1)],
}

# Benchmark bounds per headline metric: (Good above, Excellent above).
GRADE_BOUNDS: dict[str, tuple[float, float | None]] = {
    "net_pnl": (0, None),
    "win_rate_pct": (45, 55),
    "expectancy_r": (0, 0.25),
    "profit_factor": (1, 1.5),
    "avg_trade_r": (0, 0.3),
    "sharpe_ratio": (1, 2),
    "calmar_ratio": (1, 3),
    "recovery_factor": (1, 3),
}
# Drawdown magnitude bounds: Excellent below the first, Good below the second.
DRAWDOWN_BOUNDS = (10, 20)


def _compare(value: Column, op: str, threshold) -> Column:
    t = F.lit(threshold)
    return {">=": value >= t, ">": value > t, "==": value == t}[op]


def band(value: Column | str, kpi: str) -> Column:
    """Band name of a KPI value; null for a null value."""
    value = col_(value)
    out = None
    for name, op, threshold in BAND_RULES[kpi]:
        cond = _compare(value, op, threshold)
        out = F.when(cond, name) if out is None else out.when(cond, name)
    return out.when(value.isNotNull(), "red")


def band_color(band_name: Column | str) -> Column:
    b = col_(band_name)
    return (F.when(b == "green", COLORS["green"]).when(b == "amber", COLORS["amber"])
            .when(b == "red", COLORS["red"]))


def grade(metric: Column | str, value: Column | str) -> Column:
    """'Excellent', 'Good' or 'Below' against the benchmark bounds; null for null."""
    metric, value = col_(metric), col_(value)
    out = None
    for name, (good, excellent) in GRADE_BOUNDS.items():
        is_metric = metric == name
        if excellent is not None:
            branch = F.when(value > excellent, "Excellent").when(value > good, "Good").otherwise("Below")
        else:
            branch = F.when(value > good, "Good").otherwise("Below")
        out = F.when(is_metric, branch) if out is None else out.when(is_metric, branch)
    mag = F.abs(value)
    dd = F.when(mag < DRAWDOWN_BOUNDS[0], "Excellent").when(mag < DRAWDOWN_BOUNDS[1], "Good").otherwise("Below")
    out = out.when(metric == "max_drawdown_pct", dd)
    return F.when(value.isNotNull(), out)
