"""Fixed schemas of the payloads and tables, and the utility catalogue.

Payload schemas are applied with ``from_json``; nothing is inferred.  Point
values and item quantities are ``VARIANT`` so that an absent field (SQL NULL),
an explicit JSON null and a numeric string stay distinguishable.
"""

from __future__ import annotations

# One element of a reading response body (the body is a JSON array of these).
READING_NODE = (
    "STRUCT<ID: BIGINT, Name: STRING, Result: ARRAY<STRUCT<Func: STRING, Unit: STRING, "
    "Utl: STRING, Values: ARRAY<STRUCT<Time: BIGINT, Value: VARIANT>>>>>"
)
READING_BODY = f"ARRAY<{READING_NODE}>"
# The same with point values as text: a number's text, a string's content.
READING_BODY_TEXT_VALUES = READING_BODY.replace("Value: VARIANT", "Value: STRING")

# One element of an invoice response body.
INVOICE = (
    "STRUCT<Billing: STRUCT<Name: STRING>, Start: BIGINT, End: BIGINT, "
    "Parts: ARRAY<STRUCT<Name: STRING, VAT: DOUBLE, Items: ARRAY<STRUCT<Quantity: VARIANT, "
    "QuantityUnit: STRING, Total: DOUBLE, Rate: DOUBLE, Start: BIGINT, End: BIGINT>>>>>"
)
INVOICE_BODY = f"ARRAY<{INVOICE}>"
# The same with item quantities as text.
INVOICE_BODY_TEXT_QUANTITIES = INVOICE_BODY.replace("Quantity: VARIANT", "Quantity: STRING")

READING_RESPONSES = (
    "response_id BIGINT, account_id BIGINT, request_node_id BIGINT, selector STRING, "
    "range_from BIGINT, fetched_at TIMESTAMP, landed_at TIMESTAMP, http_status INT, body STRING"
)
INVOICE_RESPONSES = (
    "response_id BIGINT, account_id BIGINT, fetched_at TIMESTAMP, landed_at TIMESTAMP, "
    "http_status INT, body STRING"
)

# Key of the readings table; compared exactly and null-safely.
READING_KEY = ("node_id", "node_name", "func", "unit", "utl", "ts")
READING_COLUMNS = ("account_id",) + READING_KEY + ("value",)
READINGS = (
    "account_id BIGINT, node_id BIGINT, node_name STRING, func STRING, unit STRING, "
    "utl STRING, ts TIMESTAMP_NTZ, value DOUBLE"
)

INVOICE_LINE_KEY = ("account_id", "start_date", "part_name")
INVOICE_LINE_COLUMNS = (
    "account_id",
    "billing_name",
    "start_date",
    "end_date",
    "part_name",
    "quantity",
    "quantity_unit",
    "total_cost_with_vat",
    "rate_with_vat",
)
INVOICE_LINES = (
    "account_id BIGINT, billing_name STRING, start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ, "
    "part_name STRING, quantity DECIMAL(18,3), quantity_unit STRING, "
    "total_cost_with_vat DECIMAL(18,2), rate_with_vat DECIMAL(18,2)"
)

# Storage limits of the target tables (characters).
MAX_NODE_NAME = 255
MAX_SERIES_FIELD = 50
MAX_INVOICE_NAME = 64
MAX_QUANTITY_UNIT = 10

# The VAT factor applied to net unit rates.
VAT_FACTOR = 1.25

# The utility catalogue: code, function ('con' is summed, 'val' averaged),
# name, the invoice part that prices it, and how many days the first fetch
# looks back when nothing is stored yet.
UTILITIES = (
    ("ELEC", "con", "Electricity", "Elenergi", None),
    ("HEAT", "con", "Heating", None, None),
    ("HW", "con", "Hot water", "Varmvatten", None),
    ("CW", "con", "Cold water", "Kallvatten", None),
    ("T", "val", "Temperature", None, 365),
)
UTILITY_TYPES = "utl STRING, func STRING, name STRING, part_name STRING, backfill_days INT"

# Utility code -> invoice part that prices it.
PART_OF_UTILITY = {utl: part for utl, _, _, part, _ in UTILITIES if part is not None}
