"""The nine marketplace tables of the raw zone and how to read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDERS = "shop_orders"
CUSTOMERS = "customers"
PAYMENTS = "order_payments"
ITEMS = "order_items"
REVIEWS = "order_reviews"
PRODUCTS = "products"
SELLERS = "sellers"
GEOLOCATION = "geolocation"
CATEGORY_NAMES = "category_names"

# The nine exports of the marketplace, in the order they are ingested.
MARKETPLACE_TABLES = (ORDERS, CUSTOMERS, PAYMENTS, ITEMS, PRODUCTS, REVIEWS, SELLERS,
                      GEOLOCATION, CATEGORY_NAMES)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` datasets."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one Parquet table; projections and filters applied later reach the scan."""
    return spark.read.parquet(table_path(root, name))


class Marketplace:
    """Lazy handles on the marketplace tables stored under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def orders(self) -> DataFrame:
        return self.table(ORDERS)

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMERS)

    @property
    def payments(self) -> DataFrame:
        return self.table(PAYMENTS)

    @property
    def items(self) -> DataFrame:
        return self.table(ITEMS)

    @property
    def reviews(self) -> DataFrame:
        return self.table(REVIEWS)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)

    @property
    def sellers(self) -> DataFrame:
        return self.table(SELLERS)

    @property
    def geolocation(self) -> DataFrame:
        return self.table(GEOLOCATION)

    @property
    def category_names(self) -> DataFrame:
        return self.table(CATEGORY_NAMES)
