"""Registry of named queries (run on a data directory) and reports (run on a star schema)."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from starloom.learning.segments import segment_customers
from starloom.quality import constraints
from starloom.reports import chargebacks, customers, estimates, payments, screening
from starloom.star import Star

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "plans",
    "streaming",
    "quality",
    "maintenance",
    "reports",
    "learning",
)

REPORT_REGISTRY: dict[str, Callable[[Star], DataFrame]] = {
    report.__name__: report
    for report in (
        payments.yearly_totals,
        payments.time_rollup,
        payments.gateway_method_cube,
        payments.gateway_shares,
        payments.net_balance,
        payments.volume_anomalies,
        customers.top_spenders,
        customers.customer_totals,
        customers.cohort_retention,
        customers.paid_after_fraud,
        customers.velocity,
        chargebacks.monthly_rates,
        chargebacks.gateway_rates,
        chargebacks.matched_payments,
        chargebacks.lag_statistics,
        chargebacks.open_by_day,
        chargebacks.vintage,
        chargebacks.ultimate_counts,
        screening.audit_draw,
        screening.normal_amounts,
        estimates.active_customers,
        estimates.amount_quantiles,
        constraints.control_totals,
        constraints.orphan_keys,
        constraints.repeated_members,
        constraints.fixed_id_status,
        segment_customers,
    )
}


def all_queries() -> dict[str, Query]:
    """Return the public `(spark, data_dir)` functions of each `queries` module, keyed by name."""
    modules = [import_module(f"starloom.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
