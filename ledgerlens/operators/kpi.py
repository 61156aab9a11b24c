"""KPI status bands, benchmark grades, display strings and the report card.

Everything here is a projection over one-row-per-selection (or per-account)
measure tables; the one reshaping step, from wide KPIs to metric rows, is
`unpivot`, which stays a narrow operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import formatting as fmt
from ..functions.bands import band, band_color, grade

SELECTION_BANDS = {  # measure column -> band rule
    "net_pnl": "net_pnl",
    "win_rate": "win_rate",
    "avg_trade_r": "avg_trade_r",
    "recovery_factor": "recovery_factor",
}
RATIO_METRICS = ["expectancy_r", "profit_factor", "sharpe", "calmar"]


def band_of(measures: DataFrame, measure: str, rule: str | None = None, keys=("selection_id",)) -> DataFrame:
    """value, band and colour of one measure per row."""
    b = band(F.col(measure), rule or measure)
    return measures.select(*keys, F.col(measure).alias("value"), b.alias("band"), band_color(b).alias("color"))


def band_ratios(measures: DataFrame) -> DataFrame:
    """Four rows per selection: bands of expectancy, profit factor, Sharpe and Calmar.

    Each metric's row is built with its own band rule and the four rows are
    exploded from one array, a narrow projection per selection.
    """
    rows = []
    for m in RATIO_METRICS:
        value = F.col(m).cast("double")
        b = band(value, m)
        rows.append(F.struct(F.lit(m).alias("metric"), value.alias("value"), b.alias("band"),
                             band_color(b).alias("color")))
    return (measures.select("selection_id", F.explode(F.array(*rows)).alias("_row"))
            .select("selection_id", "_row.metric", "_row.value", "_row.band", "_row.color"))


GRADED = ["net_pnl", "win_rate_pct", "expectancy_r", "profit_factor", "avg_trade_r", "sharpe_ratio", "calmar_ratio",
          "recovery_factor", "max_drawdown_pct"]


def grade_metrics(metrics: DataFrame) -> DataFrame:
    """Nine rows per account: each headline metric with its Good/Excellent grade."""
    wide = metrics.select("account_id", *[F.col(m).cast("double").alias(m) for m in GRADED])
    long = wide.unpivot("account_id", GRADED, "metric", "value")
    return long.select("account_id", "metric", "value", grade("metric", "value").alias("grade"))


def format_kpis(card: DataFrame) -> DataFrame:
    """Display strings of each selection's KPIs."""
    return card.select(
        "selection_id",
        fmt.currency("net_pnl").alias("net_pnl_text"),
        fmt.percent("win_rate").alias("win_rate_text"),
        fmt.r_multiple("expectancy_r").alias("expectancy_text"),
        fmt.r_multiple("avg_trade_r").alias("avg_trade_r_text"),
        fmt.plain("profit_factor").alias("profit_factor_text"),
        fmt.plain("sharpe").alias("sharpe_text"),
        fmt.plain("calmar").alias("calmar_text"),
        fmt.plain("recovery_factor").alias("recovery_text"),
    )


def report_card(measures: DataFrame) -> DataFrame:
    """One KPI row per selection: title, the eight measures and their bands."""
    bands = {
        "net_pnl_band": band("net_pnl", "net_pnl"),
        "win_rate_band": band("win_rate", "win_rate"),
        "avg_trade_r_band": band("avg_trade_r", "avg_trade_r"),
        "recovery_band": band("recovery_factor", "recovery_factor"),
        "expectancy_band": band(F.col("expectancy_r").cast("double"), "expectancy_r"),
        "profit_factor_band": band(F.col("profit_factor").cast("double"), "profit_factor"),
        "sharpe_band": band("sharpe", "sharpe"),
        "calmar_band": band(F.col("calmar").cast("double"), "calmar"),
    }
    return measures.select(
        "selection_id", "title", "net_pnl", "win_rate", "expectancy_r", "profit_factor", "avg_trade_r", "sharpe",
        "calmar", "recovery_factor", *[c.alias(k) for k, c in bands.items()])
