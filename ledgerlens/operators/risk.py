"""The chance of a deep drawdown or a losing year, from simulated years of trading days."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.numeric import units
from .gold import TRADING_DAYS_PER_YEAR

#: With so many simulated years a probability's standard error is 0.005 at most.
YEARS = 10_000
YEARS_AT_ONCE = 1_000
SEED = 1
PROBABILITIES = "p_drawdown_10 double, p_drawdown_20 double, p_loss double"


def simulate_years(days: np.ndarray, start: float, years: int = YEARS, length: int = TRADING_DAYS_PER_YEAR) -> tuple[float, float, float]:
    """Shares of simulated years with a drawdown of 10 %, with one of 20 %, and with a loss at the end.

    `days` and `start` are whole ten-thousandths, so that a balance exactly at a limit counts.
    """
    rng, hits = np.random.default_rng(SEED), np.zeros(3)
    for done in range(0, years, YEARS_AT_ONCE):
        drawn = days[rng.integers(len(days), size=(min(YEARS_AT_ONCE, years - done), length))]
        balance = start + np.cumsum(drawn, axis=1)
        peak = np.maximum(np.maximum.accumulate(balance, axis=1), start)
        fall = peak - balance
        hits += [(10 * fall >= peak).any(axis=1).sum(), (5 * fall >= peak).any(axis=1).sum(), (balance[:, -1] < start).sum()]
    return tuple(hits / years)


def drawdown_risk(silver: DataFrame, years: int = YEARS) -> DataFrame:
    """Each account's chance of a 10 % and a 20 % drawdown and of a loss within a year of days like those it has had.

    A year starts at the balance that the broker last reported and draws its days' P&L from the account's own days,
    each equally likely.  Without such days or a positive balance the chances are null.  Reruns agree.

    Trades are summed by day first, so what is gathered for an account is bounded by its days.
    """
    last = F.when(F.col("closing_time").isNotNull(), F.struct("closing_time", "id", "balance"))
    accounts = (silver.groupBy("account_id", "trade_date").agg(F.sum("net_pnl").alias("pnl"), F.max(last).alias("last"))
                .groupBy("account_id").agg(F.array_sort(F.collect_list(units("pnl").cast("double"))).alias("days"), F.max("last").alias("last")))

    @F.pandas_udf(PROBABILITIES)
    def chances(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for days, start in batches:
            known = [simulate_years(np.asarray(d), s, years) if len(d) and s > 0 else (None,) * 3 for d, s in zip(days, start)]
            yield pd.DataFrame(known, columns=["p_drawdown_10", "p_drawdown_20", "p_loss"], dtype="float64")

    # Simulating takes far longer than moving an account's days, so accounts are dealt evenly to all tasks.
    dealt = accounts.repartition(silver.sparkSession.sparkContext.defaultParallelism, "account_id")
    simulated = dealt.withColumn("p", chances("days", units("last.balance").cast("double")))
    return simulated.select("account_id", F.size("days").cast("bigint").alias("days"),
                            F.col("last.balance").cast(schemas.BALANCE).alias("start_balance"), "p.*")
