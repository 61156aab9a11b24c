"""What costs an account most, and how long its winning and losing streaks are."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.numeric import round_ratio, units
from ..functions.timeparse import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date
from .gold import pct

DIMENSIONS = ("trade_type", "direction", "symbol", "day_of_week_num", "opening_hour")
WHOLE_ACCOUNT = ""


def critical_findings(silver: DataFrame) -> DataFrame:
    """The segment of trades that lost each account most, for every dimension and pair of dimensions.

    A segment is all trades that agree in one or two dimensions; a null is a value of its own.  Dimensions in which
    no segment lost money have no row.

    Trades are summed once for each combination of all dimensions, so only these sums are repeated for the segments.
    """
    hour = F.expr(f"pmod(unix_micros(opening_time), {MICROS_PER_DAY}) div {MICROS_PER_HOUR}")
    cells = silver.withColumn("opening_hour", hour).groupBy("account_id", *DIMENSIONS).agg(
        F.count("*").alias("trades"), F.sum("net_pnl").alias("net_pnl"), F.count_if(F.col("trade_outcome") == "Win").alias("wins"))
    text = lambda name: F.col(name).cast("string") if name else F.lit(None).cast("string")
    segment = lambda name, first=None, second=None: F.struct(
        F.lit(name).alias("dimensions"), text(first).alias("value_1"), text(second).alias("value_2"))
    segments = [segment(WHOLE_ACCOUNT), *[segment(d, d) for d in DIMENSIONS],
                *[segment(f"{a}+{b}", a, b) for a, b in combinations(DIMENSIONS, 2)]]
    sums = cells.withColumn("s", F.explode(F.array(*segments))).groupBy("account_id", "s.dimensions", "s.value_1", "s.value_2").agg(
        F.sum("trades").alias("trades"), F.sum("net_pnl").cast(schemas.MONEY).alias("net_pnl"), F.sum("wins").alias("wins"))
    rank = F.struct("net_pnl", F.col("value_1").isNull().alias("n1"), "value_1", F.col("value_2").isNull().alias("n2"), "value_2",
                    "trades", "wins")
    worst = sums.where(F.col("net_pnl") < 0).groupBy("account_id", "dimensions").agg(F.min(rank).alias("w"))
    # An account that did not lose money has no row of its own here, which leaves its loss shares null.
    account = F.max(F.when(F.col("dimensions") == WHOLE_ACCOUNT, F.col("w.net_pnl"))).over(Window.partitionBy("account_id"))
    share = round_ratio(units("w.net_pnl") * 100, units("account"), 1).cast("decimal(22,1)")
    return worst.withColumn("account", account).where(F.col("dimensions") != WHOLE_ACCOUNT).select(
        "account_id", "dimensions", "w.value_1", "w.value_2", "w.trades", "w.net_pnl",
        pct(F.col("w.wins"), F.col("w.trades")).cast(schemas.PCT2).alias("win_rate_pct"), share.alias("loss_share_pct"))


def trade_streaks(silver: DataFrame) -> DataFrame:
    """Each account's longest winning and losing streak, and the streak still running, in the order of closing.

    Trades without a closing time take no part.  Of equally long losing streaks the earliest is shown.

    Runs of one outcome are found day by day, so a busy account is spread over its days.  Only a day's first and last
    run can go on in another day.  Of the runs between them the longest are enough, so a day has four rows at most when
    runs are joined along the whole account.

    A run is read off its last trade, as the difference to the last trade of the run before.  So a day's trades are
    sorted once and never grouped by run, which would sort and hold them again.
    """
    outcome = F.col("trade_outcome")
    by_day = Window.partitionBy("account_id", "day").orderBy("closing_time", "id")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    before = lambda name: F.coalesce(F.lag(name).over(by_day), F.lit(0))
    closed = silver.where(F.col("closing_time").isNotNull()).withColumn("day", utc_date("closing_time"))
    ends = closed.select(
        "account_id", "day", "closing_time", "id", "trade_outcome", F.lead(outcome).over(by_day).alias("next_outcome"),
        F.lead("closing_time").over(by_day).alias("next_time"), F.min("closing_time").over(so_far).alias("day_start"),
        F.count("*").over(so_far).alias("trades"), F.count("net_pnl").over(so_far).alias("booked"),
        F.coalesce(F.sum("net_pnl").over(so_far), F.lit(0)).alias("total"),
    ).where(F.col("next_time").isNull() | ~outcome.eqNullSafe(F.col("next_outcome")))
    runs = ends.select(
        "account_id", "day", "closing_time", "id", "trade_outcome", (F.col("trades") - before("trades")).alias("n"),
        F.when(F.col("booked") > before("booked"), F.col("total") - before("total")).alias("pnl"),
        F.coalesce(F.lag("next_time").over(by_day), "day_start").alias("start"),
        F.lag("next_time").over(by_day).isNull().alias("opens_day"), F.col("next_time").isNull().alias("ends_day"))
    # The smallest is the longest run, and of equally long ones the earliest.
    run = F.struct((-F.col("n")).alias("size"), "closing_time", "id", "trade_outcome", "n", "pnl", "start")
    opens, closes = F.col("opens_day"), F.col("ends_day") & ~F.col("opens_day")
    between = lambda kind: ~F.col("opens_day") & ~F.col("ends_day") & (outcome == kind)
    kept = [F.min(F.when(which, run)).alias(name) for name, which in
            {"head": opens, "win": between("Win"), "loss": between("Loss"), "tail": closes}.items()]
    days = runs.groupBy("account_id", "day").agg(*kept).select(
        "account_id", "day", F.inline(F.array_compact(F.array("head", "win", "loss", "tail"))))
    along = Window.partitionBy("account_id").orderBy("day", "closing_time", "id")
    goes_on = outcome.eqNullSafe(F.lag(outcome).over(along)) & (F.col("day") != F.lag("day").over(along))
    last = F.struct("closing_time", "id")
    streaks = (days.withColumn("turns", F.when(goes_on, 0).otherwise(1))
               .withColumn("streak", F.sum("turns").over(along.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy("account_id", "streak").agg(F.max(outcome).alias("trade_outcome"), F.sum("n").alias("n"), F.sum("pnl").alias("pnl"),
                                                    F.min("start").alias("start"), F.max(last).alias("last")))
    longest = lambda kind: F.coalesce(F.max(F.when(outcome == kind, F.col("n"))), F.lit(0)).cast("bigint")
    loss = F.min(F.when(outcome == "Loss", F.struct((-F.col("n")).alias("n"), "last", "start", "pnl")))
    return streaks.groupBy("account_id").agg(
        longest("Win").alias("longest_win"), longest("Loss").alias("longest_loss"), loss.alias("loss"),
        F.max(F.struct("last", "trade_outcome", "n")).alias("current")).select(
        "account_id", "longest_win", "longest_loss", F.col("loss.pnl").cast(schemas.MONEY).alias("loss_pnl"),
        F.col("loss.start").alias("loss_from"), F.col("loss.last.closing_time").alias("loss_to"),
        F.col("current.trade_outcome").alias("current_outcome"), F.col("current.n").cast("bigint").alias("current_length"))
