"""Declared schemas of every input and stored table.

Readers never infer a schema: reports arrive as text exports whose types
drift from file to file, so each source is read against one of these.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
_F = T.DoubleType()
AMOUNT = T.DecimalType(18, 2)
SALES = T.DecimalType(28, 2)
REVENUE = T.DecimalType(38, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHIPMENT_HISTORY = _schema(
    ("row_no", _L), ("ship_date", _D), ("item_id", _S), ("quantity", _L),
    ("product_amount", AMOUNT), ("warehouse_id", _S), ("postal_code", _L),
    ("cluster", _S), ("sales", SALES),
)

SHIPMENT_REPORT = _schema(
    ("line_no", _L), ("merchant_sku", _S), ("fnsku", _S), ("asin", _S),
    ("order_id", _S), ("customer_shipment_date", _S), ("quantity", _L),
    ("product_amount", AMOUNT), ("currency", _S), ("shipping_amount", AMOUNT),
    ("gift_amount", AMOUNT), ("fc", _S), ("shipment_to_city", _S),
    ("shipment_to_state", _S), ("shipment_to_postal_code", _S),
)

LEDGER_REPORT = _schema(
    ("entry_id", _L), ("report_id", _L), ("ledger_date", _D), ("fnsku", _S),
    ("msku", _S), ("asin", _S), ("title", _S), ("disposition", _S),
    ("starting_balance", _L), ("receipts", _L), ("customer_shipments", _L),
    ("customer_returns", _L), ("lost", _L), ("ending_balance", _L), ("location", _S),
)

# The stored inventory summary keeps its date as yyyy-MM-dd text, blank when
# there was no fall in stock.
STORED_SUMMARY = _schema(
    ("item_id", _S), ("warehouse_id", _S), ("current_stock", _L),
    ("last_order_date", _S), ("days_since_last_order", _L),
)

SUMMARY = _schema(
    ("item_id", _S), ("warehouse_id", _S), ("current_stock", _L),
    ("last_order_date", _D), ("days_since_last_order", _L),
)

WAREHOUSES = _schema(("warehouse_id", _S), ("postal_code", _L), ("priority", _I))

POSTAL_POINTS = _schema(("line_no", _L), ("postal_code", _L), ("lat", _F), ("lon", _F))

# Typed shipment lines as the forecast uses them.
SALES_LINES = _schema(
    ("ship_date", _D), ("item_id", _S), ("quantity", _L), ("product_amount", AMOUNT),
    ("warehouse_id", _S), ("postal_code", _L), ("cluster", _S), ("sales", SALES),
)
SALES_COLUMNS = tuple(f.name for f in SALES_LINES.fields)
