"""Order attributes from the two order tables, each deduplicated by order before any join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillwatch import rules
from tillwatch.operators.narrowing import prefilter_by_keys
from tillwatch.sources.tables import ShopTables


def prefilter_order_tables(shop: ShopTables, order_ids: DataFrame) -> ShopTables:
    """Prefilter both order tables of ``shop`` by ``order_ids``. Some other orders may remain."""
    return shop._replace(
        orders=prefilter_by_keys(shop.orders, order_ids),
        recurring=prefilter_by_keys(shop.recurring, order_ids),
    )


def subscription_orders(orders: DataFrame) -> DataFrame:
    """Return orders placed in a subscription part of the site, with ``mark`` set to ``SUB``."""
    subscriptions = orders.filter(col("site_part").isin(*rules.SUBSCRIPTION_SITE_PARTS))
    return (
        subscriptions.select("order_id")
        .dropna()
        .distinct()
        .withColumn("mark", lit(rules.SUB))
    )


def first_attempt_orders(recurring: DataFrame) -> DataFrame:
    """Return subscription orders that have a first billing attempt, not just dunning retries."""
    return recurring.filter(col("attempts") == 1).select("order_id").dropna().distinct()


def build_order_attributes(orders: DataFrame, recurring: DataFrame) -> DataFrame:
    """Return all order attributes the funnels need, one row per ``order_id`` and ``trait``."""
    subscriptions = subscription_orders(orders).select(
        "order_id", lit("subscription").alias("trait")
    )
    return subscriptions.union(
        first_attempt_orders(recurring).select("order_id", lit("first_attempt"))
    )


def site_parts(orders: DataFrame) -> DataFrame:
    """Return each order's ``site_part``, taking the maximum if there are several."""
    return (
        orders.dropna().groupBy("order_id").agg(F.max("site_part").alias("site_part"))
    )


def resolve_order_type(rows: DataFrame) -> DataFrame:
    """Add ``order_type`` from the gateway's label, falling back to ``mark`` and then ``BUY``."""
    return rows.withColumn(
        "order_type", coalesce("gateway_order_type", "mark", lit(rules.BUY))
    )
