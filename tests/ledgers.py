"""Small hand-made ledgers for tests; every trade and file here is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens import schemas

LOADED = dt.datetime(2026, 4, 2, 12, 0, 0)


def ledger_row(id_, open_raw, close_raw, net, balance, order_id=None, account_id=1, direction="Buy",
               symbol="XAGUSD", entry="31.40", close_price="31.15"):
    values = {n: None for n in schemas.LEDGER_NAMES}
    values.update(
        id=id_, order_id=order_id or f"OID{id_}", symbol=symbol, opening_direction=direction,
        closing_direction="Sell", opening_time_raw=open_raw, closing_time_raw=close_raw,
        entry_price=Decimal(entry), closing_price=Decimal(close_price),
        net_pnl=None if net is None else Decimal(net), balance=None if balance is None else Decimal(balance),
        loaded_at=LOADED, source_file="golden.xlsx", account_id=account_id)
    return tuple(values[n] for n in schemas.LEDGER_NAMES)


# Eight trades hitting the classification and curve boundaries (invented values).
GOLDEN = [
    ledger_row(1, "12/03/2026 14:21:09", "13/03/2026 12:36:27", "-0.24", "9999.76"),
    ledger_row(2, "13/03/2026 14:00:00.000", "13/03/2026 15:00:00.000", "-49.76", "9950.00"),
    ledger_row(3, "15/03/2026 22:00:00.000", "15/03/2026 23:00:00.001", "50.00", "10000.00"),
    ledger_row(4, "16/03/2026 09:00:00.5", "16/03/2026 09:30:00", "120.00", "10120.00"),
    ledger_row(5, "16/03/2026 10:00:00", "17/03/2026 10:00:00", "-200.00", "9920.00"),
    ledger_row(6, "17/03/2026 11:00:00", "18/03/2026 11:00:00.001", "10.00", "9930.00"),
    ledger_row(7, "18/03/2026 12:00:00", "18/03/2026 12:06:00", "0.00", "9930.00"),
    ledger_row(8, "01/04/2026 08:00:00", "03/04/2026 19:00:00", "175.00", "10105.00"),
]


def golden_ledger(spark):
    return spark.createDataFrame(GOLDEN, schemas.LEDGER_SCHEMA)


def export_row(source_file, row_num, order_id, open_raw="12/03/2026 14:21:09", close_raw="12/03/2026 15:30:00",
               net=1.0, balance=1000.0, account_id=1, closing_volume=1.0):
    values = {f.name: None for f in schemas.EXPORT_ROW_SCHEMA.fields}
    values.update(order_id=order_id, symbol="EURUSD", opening_direction="Buy", closing_direction="Sell",
                  opening_time_raw=open_raw, closing_time_raw=close_raw, entry_price=1.1, closing_price=1.2,
                  closing_volume=closing_volume, net_pnl=net, balance=balance, source_file=source_file,
                  row_num=row_num, account_id=account_id)
    return tuple(values[f.name] for f in schemas.EXPORT_ROW_SCHEMA.fields)


def export_file(source_file, landed_hour, sheet="Records", columns=21, account_id=1):
    landed = dt.datetime(2026, 3, 20, landed_hour)
    return (source_file, account_id, landed, landed, sheet, columns, "Desk")
