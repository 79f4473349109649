"""The canonical order schema that all input is conformed to, and its keys."""

# Order line columns, in output order.
ORDER_FIELDS = (
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "profit",
)

# Target types of the fields that are cast; all other fields remain strings.
FIELD_TYPES = {
    "order_date": "date",
    "ship_date": "date",
    "sales": "double",
    "quantity": "int",
    "discount": "double",
    "profit": "double",
}
TYPED_ORDER_SCHEMA = ", ".join(
    f"{name} {FIELD_TYPES.get(name, 'string')}" for name in ORDER_FIELDS
)

# Two rows with the same business key describe the same order line.
BUSINESS_KEY = ("order_id", "product_id", "order_date", "customer_id")
NON_KEY_FIELDS = tuple(field for field in ORDER_FIELDS if field not in BUSINESS_KEY)

# The business key in table sort order. Date comes first because changes cluster in recent days.
ORDER_DATE_SORT_KEY = ("order_date", "order_id", "product_id", "customer_id")

# A cleaning run deduplicates within each file, not across files.
FILE_BUSINESS_KEY = ("source_file", *BUSINESS_KEY)

# Identifies a line in a source file.
LINE_ID = ("source_file", "line_no")

# Sorts the versions of an order line by arrival; the highest value is the latest.
ARRIVAL_SORT_KEY = ("arrived_at", *LINE_ID)

# A file counts as changed when any of these fields differs from its saved value.
FILE_SIGNATURE_FIELDS = ("mtime", "ctime", "size")
