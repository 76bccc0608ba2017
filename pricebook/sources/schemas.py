"""Schema and key definitions for the ERP extracts, store tables and feeds."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(19, 4)
PERCENT = DecimalType(19, 5)


def schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Concatenate the given schemas and append a nullable field for each keyword argument."""
    extra_fields = [StructField(name, dtype) for name, dtype in columns.items()]
    return StructType([field for struct in schemas for field in struct] + extra_fields)


def select_fields(source_schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([source_schema[name] for name in names])


# The columns of each ERP table as (source name, data type, normalised name).
ERP_COLUMNS: dict[str, list[tuple[str, DataType, str]]] = {
    "item_branch": [
        ("iblitm", STRING, "sku"),
        ("ibmcu", STRING, "branch"),
        ("ibsrp3", STRING, "ppl"),
        ("ibstkt", STRING, "stocking_type"),
    ],
    "base_price": [
        ("bplitm", STRING, "sku"),
        ("bpcgid", INT, "price_group"),
        ("bpuprc", LONG, "raw_price"),
        ("bpeftj", INT, "raw_effective"),
        ("bpexdj", INT, "raw_expiry"),
        ("bpupmj", INT, "raw_update_day"),
    ],
    "quote_header": [
        ("q456qttype", STRING, "quote_type"),
        ("q456qtno", LONG, "quote_number"),
        ("q456qtstat", STRING, "quote_status"),
        ("q4ctr", STRING, "country"),
    ],
    "quote_customer": [
        ("kc56qttype", STRING, "quote_type"),
        ("kc56qtno", LONG, "quote_number"),
        ("kcshan", LONG, "account"),
    ],
    "quote_line": [
        ("q556qttype", STRING, "quote_type"),
        ("q556qtno", LONG, "quote_number"),
        ("q5litm", STRING, "sku"),
        ("q5ittp", STRING, "ppl"),
        ("q5qty", LONG, "raw_quantity"),
        ("q5adpe", LONG, "raw_discount"),
        ("q556num1", LONG, "raw_fixed_price"),
        ("q5eftj", INT, "raw_effective"),
        ("q5efdj", INT, "raw_expiry"),
        ("q5upmj", INT, "raw_update_day"),
        ("q5upmt", INT, "raw_update_clock"),
        ("q5ctr", STRING, "country"),
    ],
    "address_book": [
        ("aban8", LONG, "st"),
        ("aban81", LONG, "parent"),
        ("abat1", STRING, "status"),
    ],
}

ERP_TABLES = {
    table: schema(**{column: dtype for column, dtype, _ in columns})
    for table, columns in ERP_COLUMNS.items()
}

# Keys list their most selective column first, because Spark sorts fastest when the first column has few ties.
PRODUCT_KEY = ["product", "product_type"]
LIST_PRICE_KEY = ["sku", "effective_date", "expiration_date"]
QUOTE_HEADER_KEY = ["quote_number", "quote_type"]
QUOTE_ITEM_KEY = ["sku", *QUOTE_HEADER_KEY, "min_order_quantity"]
QUOTE_KEY = [*QUOTE_ITEM_KEY, "st"]

# The quote key columns in output order.
QUOTE_KEY_COLUMNS = ["quote_type", "quote_number", "sku", "st", "min_order_quantity"]

AUDIT = schema(updated_by=STRING, updated_date=TIMESTAMP)
_DATES = schema(
    effective_date=TIMESTAMP, expiration_date=TIMESTAMP, e1_updated_date=TIMESTAMP
)

LIST_PRICES = schema(schema(sku=STRING, list_price=PRICE), _DATES)
RESOLVED_QUOTES = schema(
    schema(
        quote_type=STRING,
        quote_number=LONG,
        quote_status=STRING,
        sku=STRING,
        ppl=STRING,
        st=LONG,
        min_order_quantity=LONG,
        discount=PERCENT,
        fixed_price=PRICE,
    ),
    _DATES,
)
STAMPED_QUOTES = schema(RESOLVED_QUOTES, AUDIT)

_PRODUCTS = schema(
    schema(
        product=STRING, product_type=STRING, business_unit=STRING, discontinued=BOOLEAN
    ),
    AUDIT,
)
_QUOTE_PRICES = schema(schema(quote_price_id=LONG), STAMPED_QUOTES)
_ACTIONS = schema(schema(sku=STRING, action=STRING), AUDIT)
_GROUP_DETAILS = schema(
    research_group_name=STRING,
    research_group_contact_name=STRING,
    research_group_contact_phone=STRING,
    sourcing=STRING,
)

RESEARCH_GROUPS = schema(schema(research_group_id=LONG), _GROUP_DETAILS, AUDIT)

STORE_TABLES = {
    "product": _PRODUCTS,
    "product_discontinued": _PRODUCTS,
    "ship_to": schema(schema(st=LONG, status=STRING), AUDIT),
    "list_price": schema(schema(list_price_id=LONG), LIST_PRICES, AUDIT),
    "quote_price": _QUOTE_PRICES,
    "dummy_quote_price": _QUOTE_PRICES,
    "product_action": _ACTIONS,
    "product_action_backup": _ACTIONS,
    "research_group_link": schema(
        RESEARCH_GROUPS, st=LONG, link_updated_by=STRING, link_updated_date=TIMESTAMP
    ),
}

# The sales team's log of the SKUs and product lines for which ship-tos have agreed terms.
SALES_LOG = schema(st=LONG, sku=STRING, ppl=STRING, agreed_date=TIMESTAMP)

# The three price tables and their surrogate ID columns.
PRICE_TABLES = {
    "list_price": "list_price_id",
    "quote_price": "quote_price_id",
    "dummy_quote_price": "quote_price_id",
}

# The column each table's files are clustered by, so that updating one quote rewrites few files.
CLUSTER_COLUMNS = {"quote_price": "quote_number"}

# Tables that are produced only by jobs and never appear in a snapshot.
LEDGERS = {
    "price_journal": schema(
        schema(table_name=STRING, row_id=LONG, kept_id=LONG, change=STRING),
        select_fields(
            RESOLVED_QUOTES,
            "sku",
            "st",
            "quote_type",
            "quote_number",
            "min_order_quantity",
        ),
        select_fields(RESOLVED_QUOTES, "effective_date", "expiration_date"),
        schema(
            new_price=PRICE,
            new_discount=PERCENT,
            old_price=PRICE,
            old_discount=PERCENT,
            synced_at=TIMESTAMP,
        ),
    ),
    "rejected_line": schema(
        select_fields(
            RESOLVED_QUOTES,
            "quote_type",
            "quote_number",
            "sku",
            "ppl",
            "min_order_quantity",
        ),
        schema(
            country=STRING,
            problem=STRING,
            raw=ERP_TABLES["quote_line"],
            rejected_at=TIMESTAMP,
            corrected_at=TIMESTAMP,
        ),
    ),
}

# Snapshot files that contain two tables. Rows where the flag column is true belong to the second table.
PAIRED_FILES = {
    "product": ("archived", "product_discontinued"),
    "quote_price": ("is_dummy", "dummy_quote_price"),
    "product_action": ("archived", "product_action_backup"),
}

_FEED_TERMS = [
    "sku",
    "quote_type",
    "quote_number",
    "discount",
    "fixed_price",
    "min_order_quantity",
    "effective_date",
    "expiration_date",
]

FEEDS = {
    "product": schema(
        product=STRING, list_price=PRICE, discontinued=BOOLEAN, business_unit=STRING
    ),
    "product_action": select_fields(_ACTIONS, "sku", "action"),
    "product_quote": select_fields(
        RESOLVED_QUOTES, "e1_updated_date", "st", *_FEED_TERMS
    ),
    "product_dummy_quote": select_fields(
        RESOLVED_QUOTES, "e1_updated_date", *_FEED_TERMS
    ),
    "research_group_st_mapping": schema(_GROUP_DETAILS, st=LONG),
    "price_deletion": schema(
        schema(table_name=STRING, row_id=LONG, reason=STRING),
        select_fields(
            RESOLVED_QUOTES,
            "sku",
            "st",
            "quote_type",
            "quote_number",
            "min_order_quantity",
        ),
        select_fields(RESOLVED_QUOTES, "effective_date", "expiration_date"),
    ),
}
FEEDS["discontinued_product"] = FEEDS["product"]
