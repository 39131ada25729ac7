"""Shop orders with nested item arrays: flags, filters and folds per order.

All work is per-row array expressions over ``order_baskets``; only the flag
totals aggregate, and they aggregate without a shuffle key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.arrays import any_suffix, cents_of, count_and_mean, keep_where_suffix
from strata.operators.quality import table_contract
from strata.plans.tables import replace_table
from strata.session import fresh_schema, read_table

FLAG_COLUMNS = ["items", "mattress", "pillow"]


def product_flags(baskets: DataFrame) -> DataFrame:
    """``items, mattress, pillow``: does an item name end in Mattress / Pillow."""
    return baskets.select(
        "items",
        any_suffix("items", "item_name", "Mattress").alias("mattress"),
        any_suffix("items", "item_name", "Pillow").alias("pillow"),
    )


def flag_totals(flags: DataFrame) -> DataFrame:
    """One row: how many rows have a true mattress flag, and a true pillow flag."""
    return flags.agg(
        F.count_if(F.col("mattress")).alias("num_mattress"),
        F.count_if(F.col("pillow")).alias("num_pillow"),
    )


def king_items(baskets: DataFrame, min_items: int = 2) -> DataFrame:
    """Orders holding at least ``min_items`` items whose id ends in 'K'."""
    kings = keep_where_suffix("items", "item_id", "K")
    return (
        baskets.select("order_id", kings.alias("king_items"))
        .where(F.size("king_items") >= min_items)
    )


def item_revenues_cents(baskets: DataFrame) -> DataFrame:
    """Every order with ``item_revenues``: each item's revenue in whole cents."""
    return baskets.select(
        "order_id", "order_ts", "items", cents_of("items", "item_revenue_in_usd").alias("item_revenues")
    )


def avg_item_revenue(baskets: DataFrame) -> DataFrame:
    """``order_id, priced_items, avg_item_revenue`` folded from each item array."""
    folded = count_and_mean("items", "item_revenue_in_usd")
    return baskets.select("order_id", folded.alias("f")).select(
        "order_id", F.col("f.n").alias("priced_items"), F.col("f.mean").alias("avg_item_revenue")
    )


def product_sales(baskets: DataFrame) -> DataFrame:
    """``item_id, orders, units, revenue_usd`` per product; rows of one ``order_id`` are copies.

    Each order is summed per product first, so that it counts once however often it holds one."""
    orders = baskets.select("order_id", "items").dropDuplicates(["order_id"])
    units = orders.select("order_id", F.explode("items").alias("unit")).where("unit IS NOT NULL")
    per_order = units.groupBy("order_id", F.col("unit.item_id").alias("item_id")).agg(
        F.count(F.lit(1)).alias("units"), F.sum("unit.item_revenue_in_usd").alias("revenue")
    )
    return per_order.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue_usd")
    )


def items_bought_together(baskets: DataFrame, block: int = 500) -> DataFrame:
    """``item_a, item_b, orders``: how many orders hold both products, ``item_a`` sorting first.

    An order's products are paired by blocks of ``block``. The blocks are what is shuffled: that drops
    copies of an order and deals out the work of a very large one. Pairs are summed before their shuffle."""
    ids = F.transform("items", lambda i: i["item_id"])
    ids = F.array_sort(F.array_distinct(F.filter(ids, lambda i: i.isNotNull())))
    orders = baskets.select("order_id", ids.alias("ids")).where(F.size("ids") > 1)
    last = F.floor((F.size("ids") - 1) / block).cast("int")
    blocks = orders.select("*", F.explode(F.sequence(F.lit(0), last)).alias("i")).select("*", F.explode(F.sequence("i", last)).alias("j"))
    part = lambda k: F.slice("ids", F.col(k) * block + 1, F.lit(block))
    blocks = blocks.select("order_id", "i", "j", part("i").alias("one"), part("j").alias("two")).distinct()
    pairs = blocks.select(F.explode("one").alias("item_a"), "two").select("item_a", F.explode("two").alias("item_b"))
    return pairs.where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders"))


def store_and_check_flags(spark: SparkSession, baskets: DataFrame, table: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the flags table, check it against the source, and total its flags.

    Expected values (row count and flag totals) come from one aggregation over
    the source; the actual ones from one aggregation over the stored table.
    The report and the totals are stored beside the flags, as ``<table>_check`` and
    ``<table>_totals``; a check that isn't ok then raises.
    Returns ``(stored flags, check report, flag totals)``."""
    stored = replace_table(product_flags(baskets), table, "Orders flagged by product type", {"quality": "gold"})
    expected = product_flags(baskets).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("mattress")).alias("mattress"),
        F.count_if(F.col("pillow")).alias("pillow"),
    ).first()
    check = table_contract(
        spark,
        table,
        FLAG_COLUMNS,
        expected["rows"],
        {"mattress": expected["mattress"], "pillow": expected["pillow"]},
    )
    check = replace_table(check, f"{table}_check", "Checks of the flags table")
    totals = replace_table(flag_totals(stored), f"{table}_totals", "Orders per product type")
    if broken := [row.check_name for row in check.where("NOT ok").collect()]:
        raise ValueError(f"{table} fails {', '.join(broken)}")
    return stored, check, totals


# -- entry points -----------------------------------------------------------


def _baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "order_baskets")


def basket_product_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    table = f"{fresh_schema(spark, 'sales')}.sales_product_flags"
    stored, _, _ = store_and_check_flags(spark, _baskets(spark, source_dir), table)
    return stored


def product_flags_table_check(spark: SparkSession, source_dir: str) -> DataFrame:
    table = f"{fresh_schema(spark, 'sales')}.sales_product_flags"
    _, check, _ = store_and_check_flags(spark, _baskets(spark, source_dir), table)
    return check


def product_flag_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return flag_totals(product_flags(_baskets(spark, source_dir)))


def sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_sales(_baskets(spark, source_dir))


def product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return items_bought_together(_baskets(spark, source_dir))


def king_items_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return king_items(_baskets(spark, source_dir))


def item_revenues_in_cents(spark: SparkSession, source_dir: str) -> DataFrame:
    return item_revenues_cents(_baskets(spark, source_dir))


def basket_avg_item_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return avg_item_revenue(_baskets(spark, source_dir))


# -- reference SQL (DuckDB) over the raw tables -------------------------------

_FLAG = """CASE WHEN items IS NULL THEN NULL
  WHEN len(list_filter(items, lambda x: ends_with(x.item_name, '{s}'))) > 0 THEN true
  WHEN len(list_filter(items, lambda x: x IS NULL OR x.item_name IS NULL)) > 0 THEN NULL
  ELSE false END"""
PRODUCT_FLAGS_SQL = f"""
SELECT items, {_FLAG.format(s='Mattress')} AS mattress, {_FLAG.format(s='Pillow')} AS pillow FROM order_baskets
"""
PRODUCT_FLAG_TOTALS_SQL = f"""
SELECT count(*) FILTER (WHERE mattress) AS num_mattress, count(*) FILTER (WHERE pillow) AS num_pillow
FROM ({PRODUCT_FLAGS_SQL})
"""
_KINGS = "list_filter(items, lambda x: ends_with(x.item_id, 'K'))"
KING_ITEMS_SQL = f"""
SELECT order_id, {_KINGS} AS king_items FROM order_baskets WHERE len({_KINGS}) > 1
"""
ITEM_REVENUES_CENTS_SQL = """
SELECT order_id, order_ts, items,
       list_transform(items, lambda x: TRY_CAST(trunc(x.item_revenue_in_usd * 100) AS INTEGER)) AS item_revenues
FROM order_baskets
"""
_PRICED = "list_filter(items, lambda x: x IS NOT NULL AND x.item_revenue_in_usd IS NOT NULL)"
AVG_ITEM_REVENUE_SQL = f"""
SELECT order_id, CAST(len({_PRICED}) AS INTEGER) AS priced_items,
       CASE WHEN len({_PRICED}) > 0
            THEN list_reduce(list_prepend(0.0::DOUBLE, list_transform({_PRICED}, lambda x: x.item_revenue_in_usd)),
                             lambda a, b: a + b) / len({_PRICED}) END AS avg_item_revenue
FROM order_baskets
"""
_UNITS = """units AS (SELECT order_id, unnest(items) AS unit FROM (SELECT order_id, any_value(items) AS items FROM order_baskets GROUP BY 1))"""
PRODUCT_SALES_SQL = f"""
WITH {_UNITS}
SELECT unit.item_id AS item_id, count(DISTINCT order_id) AS orders, count(*) AS units,
       sum(unit.item_revenue_in_usd) AS revenue_usd
FROM units WHERE unit IS NOT NULL GROUP BY 1
"""
ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH {_UNITS}, o AS (SELECT DISTINCT order_id, unit.item_id AS item FROM units WHERE unit.item_id IS NOT NULL)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS orders
FROM o a JOIN o b ON a.order_id = b.order_id AND a.item < b.item GROUP BY 1, 2
"""
PRODUCT_FLAGS_TABLE_CHECK_SQL = f"""
WITH t AS (SELECT count(*) AS n, count(*) FILTER (WHERE mattress) AS m, count(*) FILTER (WHERE pillow) AS p
           FROM ({PRODUCT_FLAGS_SQL}))
SELECT 'table_exists' AS check_name, 'true' AS expected, 'true' AS actual, true AS ok
UNION ALL SELECT 'column_names', 'items,mattress,pillow', 'items,mattress,pillow', true
UNION ALL SELECT 'row_count', CAST(n AS VARCHAR), CAST(n AS VARCHAR), true FROM t
UNION ALL SELECT 'num_mattress', CAST(m AS VARCHAR), CAST(m AS VARCHAR), true FROM t
UNION ALL SELECT 'num_pillow', CAST(p AS VARCHAR), CAST(p AS VARCHAR), true FROM t
"""
