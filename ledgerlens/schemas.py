"""Declared schemas of the broker export, the ledger and the derived tables.

The broker layout has 21 columns matched by position; the reader adds the
file, the sheet row and the account that owns the landing folder.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Stored decimal type of every numeric broker column, in broker order.
PRICE = T.DecimalType(12, 5)
QTY = T.DecimalType(10, 4)
PNL = T.DecimalType(12, 4)
WIDE = T.DecimalType(14, 4)
MONEY = T.DecimalType(22, 4)
BALANCE = T.DecimalType(14, 4)
PRICE_DIFF = T.DecimalType(13, 5)
HOURS = T.DecimalType(14, 4)
PCT2 = T.DecimalType(5, 2)

# The 21 broker columns in sheet order, with their stored types (text stays text).
BROKER_COLUMNS: list[tuple[str, T.DataType]] = [
    ("order_id", T.StringType()),
    ("symbol", T.StringType()),
    ("opening_direction", T.StringType()),
    ("closing_direction", T.StringType()),
    ("opening_time_raw", T.StringType()),
    ("closing_time_raw", T.StringType()),
    ("entry_price", PRICE),
    ("closing_price", PRICE),
    ("closing_quantity", QTY),
    ("closing_volume", QTY),
    ("closing_volume_usd", WIDE),
    ("swap", QTY),
    ("commission", QTY),
    ("gross_pnl", PNL),
    ("net_pnl", PNL),
    ("balance", WIDE),
    ("pips", QTY),
    ("requested_quantity", QTY),
    ("channel", T.StringType()),
    ("label", T.StringType()),
    ("comment", T.StringType()),
]
BROKER_NAMES = [name for name, _ in BROKER_COLUMNS]
NUMERIC_COLUMNS = [(n, t) for n, t in BROKER_COLUMNS if isinstance(t, T.DecimalType)]

# Landed export rows as a sheet reader sees them: numbers are doubles.
EXPORT_ROW_SCHEMA = T.StructType(
    [T.StructField(n, T.DoubleType() if isinstance(t, T.DecimalType) else t) for n, t in BROKER_COLUMNS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("row_num", T.IntegerType()),
        T.StructField("account_id", T.LongType()),
    ]
)

EXPORT_FILE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("column_count", T.IntegerType()),
    T.StructField("platform", T.StringType()),
])

# The stored ledger (bronze): surrogate key, the broker columns, lineage, account.
LEDGER_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(n, t) for n, t in BROKER_COLUMNS]
    + [
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("account_id", T.LongType()),
    ]
)
LEDGER_NAMES = [f.name for f in LEDGER_SCHEMA.fields]

SELECTION_SCHEMA = T.StructType([
    T.StructField("selection_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("date_from", T.DateType()),
    T.StructField("date_to", T.DateType()),
    T.StructField("trade_types", T.ArrayType(T.StringType())),
    T.StructField("directions", T.ArrayType(T.StringType())),
    T.StructField("outcomes", T.ArrayType(T.StringType())),
    T.StructField("symbols", T.ArrayType(T.StringType())),
    T.StructField("name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

SILVER_COLUMNS = [
    "id", "order_id", "symbol", "direction", "closing_direction", "opening_time", "closing_time",
    "entry_price", "closing_price", "closing_quantity", "closing_volume", "closing_volume_usd",
    "swap", "commission", "gross_pnl", "net_pnl", "balance", "pips", "channel",
    "trade_date", "trade_year", "trade_month", "month_name", "day_of_week_num", "day_of_week_name",
    "iso_week", "trade_quarter", "trade_duration_hours", "trade_type", "trade_outcome",
    "price_move", "price_delta", "loaded_at", "source_file", "account_id",
]

# Trade classes are a closed set; selections and bands rely on it.
TRADE_TYPES = ("Scalp", "Intra-Day", "Swing")
OUTCOMES = ("Win", "Breakeven", "Loss")
