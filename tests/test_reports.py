"""Test reports against hand-computed results. Each order's amount defaults to 10."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.rows import source, values
from tillhouse.reports import customers, history, products, retention, sales

pytestmark = pytest.mark.usefixtures("spark")


def orders(*records):
    """Build an orders DataFrame from (customer ID, ISO date, optional field overrides) tuples."""
    return source(
        "order_history",
        *(
            {
                "order_id": f"O{n}",
                "customer_id": customer_id,
                "order_date": datetime.fromisoformat(day),
            }
            | dict(*overrides)
            for n, (customer_id, day, *overrides) in enumerate(records)
        ),
    )


def test_daily_amounts_are_exact_and_rolling_window_uses_calendar_days():
    discounted_order = {
        "quantity": 3,
        "unit_price": Decimal("19.99"),
        "discount_pct": Decimal("0.075"),
    }
    daily_df = sales.aggregate_by_day(
        orders(
            ("A", "2023-01-01", discounted_order),
            (None, "2023-01-07"),
            ("A", "2023-01-08"),
        )
    )
    expected_amounts = tuple(
        map(Decimal, ["59.97", "4.49775", "55.47225", "4.43778", "55.47225"])
    )
    assert values(daily_df)[0] == (20230101, 1, 3, *expected_amounts)
    assert values(daily_df, "date_key", "net_7_days")[1:] == [
        (20230107, Decimal("65.47225")),
        (20230108, 20),
    ]


def test_iso_week_spans_year_boundary_and_buyer_count_excludes_guests():
    weekly_df = sales.aggregate_by_week(
        orders(("A", "2020-12-28"), ("A", "2021-01-03"), (None, "2021-01-04"))
    )
    assert values(weekly_df, "iso_year", "iso_week", "order_count", "buyers") == [
        (2020, 53, 2, 1),
        (2021, 1, 1, 0),
    ]


def test_growth_is_null_when_comparison_month_is_missing():
    units_sold = [("2022-02-01", 1), ("2023-01-31", 2), ("2023-02-01", 3)]
    monthly_df = sales.aggregate_by_month(
        orders(*(("A", day, {"quantity": units}) for day, units in units_sold))
    )
    assert values(monthly_df, "units", "month_ratio", "year_ratio") == [
        (1, None, None),
        (2, None, None),
        (3, 1.5, 3.0),
    ]


def test_cube_rollups_count_distinct_buyers():
    orders_df = orders(("A", "2022-05-01"), ("A", "2023-05-01"), (None, "2023-05-01"))
    cube_df = sales.build_sales_cube(
        orders_df, source("prior_dim_customer", {}), source("prior_dim_product")
    )
    assert cube_df.count() == 8 * 2 + 8
    assert values(cube_df.where("grouping_level IN (0, 15)")) == [
        (0, 2022, "Gold", "Norland", "Unknown", 1, 1, 10, 1),
        (0, 2023, "Gold", "Norland", "Unknown", 2, 2, 20, 1),
        (15, None, None, None, None, 3, 3, 30, 1),
    ]


def test_consecutive_months_are_required_for_monthly_but_not_cohort_retention():
    orders_df = orders(
        ("A", "2023-01-05"),
        ("B", "2023-01-06"),
        ("A", "2023-02-01"),
        ("B", "2023-03-01"),
    )
    assert values(retention.monthly_retention(orders_df)) == [
        (date(2023, 1, 1), 2, 1, 0.5),
        (date(2023, 2, 1), 1, 0, 0.0),
        (date(2023, 3, 1), 1, 0, 0.0),
    ]
    cohorts_df = retention.summarize_cohorts(orders_df)
    assert values(
        cohorts_df, "months_since", "retention_rate", "value_per_customer"
    ) == [
        (0, 1.0, 10.0),
        (1, 0.5, 15.0),
        (2, 0.5, 20.0),
    ]


def test_customer_stays_active_for_exact_window_length():
    orders_df = orders(("A", "2023-01-01"), ("B", "2023-01-07"), (None, "2023-01-08"))
    assert values(retention.active_customers(orders_df, windows=[1, 7])) == [
        (date(2023, 1, 1), 1, 1),
        (date(2023, 1, 7), 1, 2),
        (date(2023, 1, 8), 0, 1),
    ]


def test_tied_customers_share_rfm_score_but_get_distinct_ranks():
    units_by_customer = {"A": 1, "B": 2, "C": 2, "D": 2, "E": 9}
    orders_df = orders(
        *(
            (customer_id, "2023-12-31", {"quantity": units})
            for customer_id, units in units_by_customer.items()
        )
    )
    scores_df = customers.rfm_scores(orders_df, date(2024, 1, 1))
    assert values(scores_df, "monetary_score") == [1, 2, 2, 2, 5]
    assert set(
        values(scores_df, "recency_days", "recency_score", "frequency_score")
    ) == {(1, 1, 1)}
    top_customers_df = customers.best_customers(
        orders_df, source("prior_dim_customer"), places=3
    )
    assert values(top_customers_df, "place", "customer_id") == [
        (1, "E"),
        (2, "B"),
        (3, "C"),
    ]


def test_lift_counts_baskets_not_orders():
    baskets = {"A": "XYY", "B": "XY", "C": "X", "D": "Z", None: "XY"}
    line_items = [
        (customer_id, item) for customer_id, items in baskets.items() for item in items
    ]
    orders_df = orders(
        *(
            (customer_id, "2023-01-01", {"product_id": item})
            for customer_id, item in line_items
        )
    )
    assert values(products.find_copurchased_products(orders_df)) == [
        ("X", "Y", 2, 3, 2, 2 * 4 / (3 * 2))
    ]


def test_history_reports_use_point_in_time_address_and_segment():
    change_date = date(2023, 2, 28)
    versions_df = source(
        "prior_dim_customer",
        {"expiry_date": change_date, "is_current": False},
        {
            "customer_key": 2,
            "effective_date": change_date,
            "city": "Newtown",
            "segment": None,
        },
    )
    location_sales_df = history.sales_by_location(
        orders(("C1", "2023-02-27"), ("C1", "2023-02-28")), versions_df
    )
    assert values(location_sales_df, "city", "orders_then", "orders_now") == [
        ("Newtown", 1, 2),
        ("Oldtown", 1, 0),
    ]
    assert values(
        history.month_end_customer_counts(
            versions_df, date(2023, 1, 1), date(2023, 2, 1)
        )
    ) == [
        (date(2023, 1, 31), "Gold", "Norland", 1),
        (change_date, "Unknown", "Norland", 1),
    ]
