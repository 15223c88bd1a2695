"""Declared schemas and check suites of the marketplace's validated tables."""

from __future__ import annotations

from gatehouse.operators.checks import (DistinctValuesInSet, MinBetween, RowCountBetween, Suite,
                                        ValuesUnique)
from gatehouse.sources.declared import DeclaredColumn, DeclaredSchema

ORDERS_SCHEMA = DeclaredSchema("orders", (
    DeclaredColumn("order_id", "string", required=True),
    DeclaredColumn("customer_id", "string"),
    DeclaredColumn("order_status", "string"),
    DeclaredColumn("order_purchase_timestamp", "timestamp_ntz"),
    DeclaredColumn("order_approved_at", "timestamp_ntz"),
    DeclaredColumn("order_delivered_carrier_date", "timestamp_ntz"),
    DeclaredColumn("order_delivered_customer_date", "timestamp_ntz"),
    DeclaredColumn("order_estimated_delivery_date", "timestamp_ntz"),
))

CUSTOMERS_SCHEMA = DeclaredSchema("customers", (
    DeclaredColumn("customer_id", "string", required=True),
    DeclaredColumn("customer_unique_id", "string", required=True),
    DeclaredColumn("customer_zip_code_prefix", "bigint", required=True),
    DeclaredColumn("customer_city", "string"),
    DeclaredColumn("customer_state", "string"),
))

PAYMENTS_SCHEMA = DeclaredSchema("payments", (
    DeclaredColumn("order_id", "string", required=True),
    DeclaredColumn("payment_sequential", "bigint", required=True),
    DeclaredColumn("payment_type", "string"),
    DeclaredColumn("payment_installments", "bigint", required=True),
    DeclaredColumn("payment_value", "double"),
))

# Allowed order statuses and payment types, as the suites declare them.
ORDER_STATUSES = ("delivered", "invoiced", "shipped", "processing", "unavailable", "canceled",
                  "created", "approved")
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

# Expected row counts of the orders and customers tables, inclusive.
ROW_COUNT_BOUNDS = (90000, 100000)
# Bounds on the smallest payment: it must be exactly zero.
MIN_PAYMENT_BOUNDS = (0, 0)


def orders_suite(row_bounds=ROW_COUNT_BOUNDS, statuses=ORDER_STATUSES) -> Suite:
    """Row count within bounds, unique order ids, statuses in the allowed set."""
    return Suite("orders_expectations", (
        RowCountBetween(*row_bounds),
        ValuesUnique("order_id"),
        DistinctValuesInSet("order_status", tuple(statuses)),
    ))


def customers_suite(row_bounds=ROW_COUNT_BOUNDS) -> Suite:
    """Row count within bounds."""
    return Suite("customers_expectations", (RowCountBetween(*row_bounds),))


def payments_suite(min_bounds=MIN_PAYMENT_BOUNDS, types=PAYMENT_TYPES) -> Suite:
    """Smallest payment value within bounds, payment types in the allowed set."""
    return Suite("payments_expectations", (
        MinBetween("payment_value", *min_bounds),
        DistinctValuesInSet("payment_type", tuple(types)),
    ))
