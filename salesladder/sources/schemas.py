"""Declared schemas of the KPI tables and the web-shop order document.

Tables are always read with these schemas, never with an inferred one, so a
file with a drifting type fails loudly instead of silently changing results.
Money is ``decimal(18,2)``; timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(9, 6)
S = T.StringType()
I = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


REP_MASTER = _struct(
    ("dataset", S), ("accountnumber", S), ("loatoassign", I), ("removalreason", I),
    ("grouplevel", I), ("groupcode", S), ("reappcamp", S),
)

KPI_ACCOUNTS = _struct(
    ("dataset", S), ("accountnumber", S), ("loatoassign", I), ("lastinvoice", T.TimestampNTZType()),
    ("removalreason", I), ("currcamp", S), ("lastcampend", S), ("purpose", S), ("reappcamp", S),
)

SALES_GROUPS = _struct(("dataset", S), ("level", I), ("levelcode", S), ("mailplan", S), ("status", I))

KPI_SNAPSHOT = _struct(
    ("dataset", S), ("accountnumber", S), ("kpi_cd", S), ("kpi_val_nr", MONEY), ("kpi_val_txt", S), ("campaign", S),
)

KPI_HISTORY = _struct(
    ("dataset", S), ("accountnumber", S), ("kpi_cd", S), ("campaign", S), ("kpi_value", MONEY), ("kpi_log", S),
)

CAMPAIGN_SALES = _struct(("dataset", S), ("accountnumber", S), ("campaign", S), ("awardsales", MONEY))

INVOICE_JOURNAL = _struct(
    ("dataset", S), ("invoiceaccount", S), ("invoicedate", T.TimestampNTZType()), ("invoiceamount", MONEY),
    ("invoicetype", I), ("purpose", S), ("awardsales", MONEY),
)

SEGMENT_LADDER = _struct(("dataset", S), ("cycle_id", I), ("rep_segment", I), ("sales_threshold", MONEY))

CAMPAIGN_CALENDAR = _struct(("dataset", S), ("campnumber", S), ("enddate", T.DateType()))

SYSTEM_PARAMS = _struct(("dataset", S), ("parmcode", S), ("pint", I))

SHOP_ORDERS = _struct(
    ("msg_seq", T.LongType()), ("received_at", T.TimestampNTZType()), ("market_code", S),
    ("target_order_id", S), ("payload", S),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "rep_master": REP_MASTER,
    "kpi_accounts": KPI_ACCOUNTS,
    "sales_groups": SALES_GROUPS,
    "kpi_snapshot": KPI_SNAPSHOT,
    "kpi_history": KPI_HISTORY,
    "campaign_sales": CAMPAIGN_SALES,
    "invoice_journal": INVOICE_JOURNAL,
    "segment_ladder": SEGMENT_LADDER,
    "campaign_calendar": CAMPAIGN_CALENDAR,
    "system_params": SYSTEM_PARAMS,
    "shop_orders": SHOP_ORDERS,
}

# Result shapes.
SNAPSHOT_RESULT = _struct(("dataset", S), ("accountnumber", S), ("kpi_val_nr", MONEY), ("kpi_val_txt", S), ("campaign", S))
HISTORY_RESULT = _struct(("dataset", S), ("accountnumber", S), ("campaign", S), ("kpi_value", MONEY), ("kpi_log", S))

# The web-shop order document under its ``detail`` envelope. Identifiers are
# text: a JSON number is kept as its digits. Money and rates are decimals, so a
# quoted number is read with its exact value.
TAX_LINE = _struct(("title", S), ("price", MONEY), ("rate", RATE))
PRICE_SET = _struct(("presentment_money", _struct(("amount", MONEY))))
ORDER_DETAIL = _struct(
    ("id", S), ("name", S), ("currency", S), ("created_at", S), ("financial_status", S), ("gateway", S),
    ("subtotal_price", MONEY), ("total_tax", MONEY),
    ("customer", _struct(("id", S))),
    ("discount_codes", T.ArrayType(_struct(("code", S)))),
    ("line_items", T.ArrayType(_struct(
        ("id", S), ("sku", S), ("quantity", I), ("fulfillment_status", S),
        ("price_set", PRICE_SET),
        ("total_discount_set", _struct(("shop_money", _struct(("amount", MONEY))))),
        ("tax_lines", T.ArrayType(TAX_LINE)),
    ))),
    ("shipping_lines", T.ArrayType(_struct(("title", S), ("price_set", PRICE_SET), ("tax_lines", T.ArrayType(TAX_LINE))))),
)
