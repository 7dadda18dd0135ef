"""Morning pipeline: reports, checks and models over the star schema, stored under ``marts``."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.batch import Report, report
from tillhouse.models.category_forecast import forecast_categories
from tillhouse.models.clusters import train_and_assign_clusters
from tillhouse.models.next_quarter import (
    predict_customer_value,
    predict_repeat_purchase,
)
from tillhouse.quality import star as checks
from tillhouse.reports import customers, estimates, history, products, retention, sales
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import workspace


def publish_marts(lake: Lake, run_day: date, names: Collection[str] = ()) -> Report:
    """Overwrite the named marts (all by default) and report their row counts."""
    builders = _get_mart_builders(lake, run_day)
    if unknown := set(names) - set(builders):
        raise ValueError(
            f"there are no marts {sorted(unknown)}; choose from {list(builders)}"
        )
    row_counts = {}
    for name in names or builders:
        with workspace(lake.spark):
            row_counts[name] = lake.table(f"marts/{name}").replace(builders[name]())
    return report("marts", **row_counts)


def _get_mart_builders(lake: Lake, run_day: date) -> dict[str, Callable[[], DataFrame]]:
    """Return builders by mart name. All read the same snapshots, regardless of later commits."""
    facts = lake.fact_sales.read()
    dim_customer = lake.dim_customer.read()
    dim_product = lake.dim_product.read()
    return {
        "daily_sales": lambda: sales.aggregate_by_day(facts),
        "weekly_sales": lambda: sales.aggregate_by_week(facts),
        "monthly_revenue": lambda: sales.aggregate_by_month(facts),
        "revenue_rollup": lambda: sales.rollup_sales(facts),
        "kpi_scorecard": lambda: sales.build_monthly_scorecard(facts),
        "aov_by_segment": lambda: sales.order_value_by_segment(facts, dim_customer),
        "sales_cube": lambda: sales.build_sales_cube(facts, dim_customer, dim_product),
        "product_performance": lambda: products.rank_products_by_net(
            facts, dim_product
        ),
        "top_products_by_category": lambda: products.best_by_category(
            facts, dim_product
        ),
        "product_pairs": lambda: products.find_copurchased_products(facts),
        "top_customers": lambda: customers.best_customers(facts, dim_customer),
        "rfm_scores": lambda: customers.rfm_scores(facts, run_day),
        "retention_monthly": lambda: retention.monthly_retention(facts),
        "cohort_retention": lambda: retention.summarize_cohorts(facts),
        "customer_lifetime_value": lambda: retention.lifetime_value(facts),
        "rolling_active_customers": lambda: retention.active_customers(facts),
        "sales_by_address_at_order": lambda: history.sales_by_location(
            facts, dim_customer
        ),
        "segment_migration": lambda: history.segment_transitions(dim_customer),
        "order_value_percentiles": lambda: estimates.order_value_percentiles(
            facts, dim_customer
        ),
        "best_sellers": lambda: estimates.best_sellers(facts),
        "dim_customer_stats": lambda: checks.version_counts(dim_customer),
        "dim_customer_audit": lambda: checks.find_history_violations(dim_customer),
        "foreign_key_orphans": lambda: checks.find_orphan_keys(
            facts, dim_customer, dim_product
        ),
        "unknown_member_coverage": lambda: checks.member_coverage(
            facts, dim_customer, dim_product
        ),
        "category_sales_forecast": lambda: forecast_categories(
            facts, dim_product, run_day
        ),
        "customer_clusters": lambda: train_and_assign_clusters(
            lake, customers.compute_rfm(facts, run_day)
        ),
        "repeat_purchase": lambda: predict_repeat_purchase(lake, facts, run_day)[0],
        "customer_value": lambda: predict_customer_value(lake, facts, run_day)[0],
    }
