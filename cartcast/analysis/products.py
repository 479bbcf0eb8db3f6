"""Product analysis: best sellers and abandoned carts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.identifiers import is_known_client
from cartcast.functions.scaling import percentage
from cartcast.functions.times import week_start
from cartcast.names import CLIENT, DAY


def find_open_carts(products: DataFrame, predictions: DataFrame) -> DataFrame:
    """Find products that a client added to the cart but did not buy on or after that day."""
    daily_activity = (
        products.where(is_known_client())
        .where("product_adds_to_cart > 0 OR item_quantity > 0")
        .groupBy(CLIENT, "product_name", DAY)
        .agg(
            F.expr("bool_or(item_quantity > 0) AS bought"),
            F.sum("quantity_added_to_cart").alias("units"),
        )
    )
    # A cart is open if and only if the latest day with an add-to-cart or purchase has no purchase.
    open_carts = (
        daily_activity.groupBy(CLIENT, "product_name")
        .agg(
            F.max(DAY).alias("last_added"),
            F.max_by("units", DAY).alias("units"),
            F.max_by("bought", DAY).alias("bought"),
        )
        .where("NOT bought")
        .drop("bought")
    )
    purchase_probs = predictions.selectExpr(
        CLIENT, "nanvl(transaction, NULL) AS transaction_probability"
    )
    return open_carts.join(purchase_probs, CLIENT, "left")


def rank_best_sellers(products: DataFrame, top_n: int) -> DataFrame:
    """Return each week's ``top_n`` products by units sold, breaking ties by views, then name."""
    weekly_sales = products.groupBy(
        week_start(DAY).alias("week_start"), "product_name"
    ).agg(
        F.sum("item_quantity").alias("units"),
        F.sum("item_revenue").alias("revenue"),
        F.sum("product_detail_views").alias("views"),
        F.sum("product_adds_to_cart").alias("adds"),
    )
    rank_window = Window.partitionBy("week_start").orderBy(
        F.desc("units"), F.desc("views"), "product_name"
    )
    # Spark applies the rank limit before the shuffle, so each task sends only its top rows per week.
    return (
        weekly_sales.where("units > 0")
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .where(F.col("sales_rank") <= top_n)
        .select(
            "week_start",
            "sales_rank",
            "product_name",
            "units",
            "revenue",
            "views",
            "adds",
        )
        .withColumn("cart_to_detail_rate", percentage("adds", "views"))
    )
