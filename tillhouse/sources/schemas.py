"""Schemas for source system data and for state persisted by previous runs."""

from collections.abc import Sequence

# Order export fields, in file order. All arrive as strings.
ORDER_FIELDS = (
    "order_id",
    "customer_id",
    "order_date",
    "product_id",
    "quantity",
    "unit_price",
    "discount_pct",
    "shipping_address",
    "status",
)

# CRM record fields. All arrive as strings.
CUSTOMER_FIELDS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "segment",
    "street",
    "city",
    "country",
    "registration_date",
    "last_updated",
)


def build_string_schema(columns: Sequence[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in columns)


SCHEMAS = {
    "order_feed": f"{build_string_schema(ORDER_FIELDS)}, file_name string, delivered_at timestamp",
    "order_csv": "file_name string, record_no bigint, record_text string, delivered_at timestamp",
    "legacy_orders": """
        order_no string, cust_no string, placed_at string, sku string, qty string,
        price_each string, rebate string, ship_to string, exported_at timestamp
    """,
    "crm_customers": f"{build_string_schema(CUSTOMER_FIELDS)}, fetched_at timestamp",
    "crm_pages": "page_id bigint, fetched_at timestamp, payload string",
    "product_catalog": """
        product_id string, product_name string, category_id bigint, brand string,
        list_price decimal(10,2), cost_price decimal(10,2), is_active boolean,
        created_at timestamp, updated_at timestamp
    """,
    "product_categories": "category_id bigint, parent_id bigint, category_name string",
    "stock_counts": "product_id string, depot string, counted_at timestamp, on_hand int",
    "events": """
        event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string
    """,
    "order_history": """
        order_id string, customer_id string, product_id string, customer_key bigint,
        product_key bigint, order_date timestamp, quantity int, unit_price decimal(10,2),
        discount_pct decimal(5,4), status string, delivered_at timestamp
    """,
    "prior_dim_customer": """
        customer_key bigint, customer_id string, first_name string, last_name string,
        full_name string, email string, segment string, city string, country string,
        full_address string, registration_date date, effective_date date, expiry_date date,
        is_current boolean, version int
    """,
    "prior_dim_product": """
        product_key bigint, product_id string, product_name string, brand string,
        category_l1 string, category_l2 string, category_l3 string, list_price decimal(10,2),
        cost_price decimal(10,2), is_active boolean, launch_date date
    """,
}
