"""Web-shop jobs over order lines and the purchase log.

Money is summed as decimals so totals and ties are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logvane.functions.ip import ipv4_to_num
from logvane.operators.grouped import combine_by_key
from logvane.operators.ranking import top_n_per_group
from logvane.operators.stats import average_ranks, weighted_correlation
from logvane.plans import sql_parts as q
from logvane.plans.common import UNKNOWN_PROVINCE, locate, province_or_unknown, purchases
from logvane.session import materialize
from logvane.sources.tables import read_table


def amount():
    """Exact line amount, price * quantity (decimal)."""
    return F.col("price") * F.col("quantity")


def order_lines(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return read_table(spark, root, "order_lines", *cols)


# ----------------------------------------------------------------------------- order lines

def top_order_lines(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Per order, the ``n`` lines with the highest price * quantity.

    Ties by product then line_id; planned as a WindowGroupLimit.
    """
    lines = order_lines(spark, root, "order_code", "line_id", "product", "price", "quantity")
    amounts = lines.select("order_code", "line_id", "product", amount().alias("amount"))
    top = top_n_per_group(amounts, ["order_code"], [F.desc("amount"), F.asc("product"), F.asc("line_id")], n)
    return top.select("order_code", "rank", "line_id", "product", "amount")


TOP_ORDER_LINES_SQL = """
WITH a AS (SELECT order_code, line_id, product, CAST(price * quantity AS DECIMAL(29,2)) AS amount FROM order_lines),
r AS (SELECT order_code,
             CAST(row_number() OVER (PARTITION BY order_code ORDER BY amount DESC, product, line_id) AS INTEGER)
             AS rank, line_id, product, amount FROM a)
SELECT * FROM r WHERE rank <= 3"""


def enrich_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with their subscriber's age, name and friend (inner join)."""
    lines = order_lines(spark, root, "line_id", "order_code", "user_code")
    subs = read_table(spark, root, "subscribers", "user_code", "age", "name", "friend_code")
    return lines.join(subs, "user_code").select("line_id", "order_code", "user_code", "age", "name", "friend_code")


ENRICH_ORDERS_SQL = """
SELECT o.line_id, o.order_code, o.user_code, s.age, s.name, s.friend_code
FROM order_lines o JOIN subscribers s ON o.user_code = s.user_code"""


def calendar_of_orders(spark: SparkSession, root: str) -> DataFrame:
    """Calendar columns of each order from its creation time (UTC)."""
    orders = order_lines(spark, root, "order_code", "created_at").groupBy("order_code") \
        .agg(F.min("created_at").alias("created_at"))
    day = F.to_date("created_at")
    return orders.select(
        "order_code", day.alias("day"),
        F.to_date(F.date_trunc("week", "created_at")).alias("week_start"),
        F.date_format("created_at", "yyyy-MM").alias("month"),
        F.year("created_at").alias("year"),
        (F.to_timestamp(F.date_add(day, 1)) - F.expr("INTERVAL 1 MICROSECOND")).alias("day_end"),
        F.datediff(F.last_day(day), day).alias("days_to_month_end"))


CALENDAR_OF_ORDERS_SQL = """
WITH o AS (SELECT order_code, min(created_at AT TIME ZONE 'UTC') AS ts FROM order_lines GROUP BY order_code)
SELECT order_code, CAST(ts AS DATE) AS day, CAST(date_trunc('week', ts) AS DATE) AS week_start,
       strftime(ts, '%Y-%m') AS month, CAST(year(ts) AS INTEGER) AS year,
       CAST(CAST(ts AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) - INTERVAL 1 MICROSECOND AS day_end,
       CAST(date_diff('day', CAST(ts AS DATE), last_day(CAST(ts AS DATE))) AS INTEGER) AS days_to_month_end
FROM o"""


def daily_spend_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Per user, spend per day and its running sum (a ROWS frame per user)."""
    lines = order_lines(spark, root, "user_code", "price", "quantity", "created_at").where(F.col("user_code").isNotNull())
    daily = (lines.groupBy("user_code", F.to_date("created_at").alias("day"))
             .agg(F.sum(amount()).cast("decimal(38,2)").alias("spend")))
    w = Window.partitionBy("user_code").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running", F.sum("spend").over(w).cast("decimal(38,2)"))


DAILY_SPEND_RUNNING_TOTAL_SQL = """
WITH d AS (SELECT user_code, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
                  CAST(sum(price * quantity) AS DECIMAL(38,2)) AS spend
           FROM order_lines WHERE user_code IS NOT NULL GROUP BY 1, 2)
SELECT user_code, day, spend,
       CAST(sum(spend) OVER (PARTITION BY user_code ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS running
FROM d"""


def order_product_string(spark: SparkSession, root: str, start: str = "#", sep: str = "|") -> DataFrame:
    """Per order, ``start`` then its products in line order, joined by ``sep``."""
    lines = order_lines(spark, root, "order_code", "line_id", "product")
    listed = lines.groupBy("order_code").agg(F.array_sort(F.collect_list(F.struct("line_id", "product"))).alias("_l"))
    joined = F.array_join(F.transform("_l", lambda e: e["product"]), sep)
    return listed.select("order_code", F.concat(F.lit(start + sep), joined).alias("products"))


ORDER_PRODUCT_STRING_SQL = """
SELECT order_code, '#|' || string_agg(product, '|' ORDER BY line_id) AS products
FROM order_lines GROUP BY order_code"""


def geometric_mean(col: str) -> tuple:
    """Aggregate expressions for a geometric mean that ignores NULLs.

    NULL if any value is negative; 0 if any value is 0; else exp(avg(ln x)).
    """
    x = F.col(col).cast("double")
    gm = (F.when(F.sum(F.when(x < 0, 1).otherwise(0)) > 0, F.lit(None).cast("double"))
          .when(F.sum(F.when(x == 0, 1).otherwise(0)) > 0, F.lit(0.0))
          .otherwise(F.exp(F.avg(F.when(x > 0, F.log(x))))))
    return gm, F.count(x)


def geometric_mean_price(spark: SparkSession, root: str) -> DataFrame:
    """Geometric mean of line prices per product, each line once."""
    gm, n = geometric_mean("price")
    return order_lines(spark, root, "product", "price").groupBy("product").agg(gm.alias("geo_mean"), n.alias("n"))


GEOMETRIC_MEAN_PRICE_SQL = """
SELECT product,
       CASE WHEN sum(CASE WHEN price < 0 THEN 1 ELSE 0 END) > 0 THEN NULL
            WHEN sum(CASE WHEN price = 0 THEN 1 ELSE 0 END) > 0 THEN 0.0
            ELSE exp(avg(CASE WHEN price > 0 THEN ln(CAST(price AS DOUBLE)) END)) END AS geo_mean,
       count(price) AS n
FROM order_lines GROUP BY product"""


PRICE_SPLITS = [0.0, 10.0, 100.0, 1000.0, float("inf")]


def bucketize(col: str, splits: list[float]):
    """Index of the left-closed interval [split_i, split_i+1) holding the value."""
    expr = None
    for i in range(len(splits) - 1):
        lo, hi = splits[i], splits[i + 1]
        cond = F.col(col) >= F.lit(lo)
        if hi != float("inf"):
            cond = cond & (F.col(col) < F.lit(hi))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def price_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Order lines per price bucket with splits 0, 10, 100, 1000, infinity."""
    lines = order_lines(spark, root, "price")
    return (lines.select(bucketize("price", PRICE_SPLITS).alias("bucket")).where(F.col("bucket").isNotNull())
            .groupBy("bucket").agg(F.count(F.lit(1)).alias("lines")))


PRICE_BUCKETS_SQL = """
SELECT CAST(CASE WHEN price >= 1000 THEN 3 WHEN price >= 100 THEN 2 WHEN price >= 10 THEN 1 ELSE 0 END AS INTEGER)
       AS bucket, count(*) AS lines
FROM order_lines WHERE price >= 0 GROUP BY 1"""


def spend_quantile_bins(spark: SparkSession, root: str, bins: int = 3) -> DataFrame:
    """Users in equal-frequency bins of total spend (approximate quantiles)."""
    from pyspark.ml.feature import QuantileDiscretizer

    spend = (order_lines(spark, root, "user_code", "price", "quantity").where(F.col("user_code").isNotNull())
             .groupBy("user_code").agg(F.sum(amount()).cast("decimal(38,2)").alias("spend")))
    as_double = spend.withColumn("_x", F.col("spend").cast("double"))
    model = QuantileDiscretizer(numBuckets=bins, inputCol="_x", outputCol="_bin", relativeError=0.0005).fit(as_double)
    return model.transform(as_double).select("user_code", "spend", F.col("_bin").cast("int").alias("bin"))


def price_quantity_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson and Spearman (average ranks for ties) of price and quantity.

    Equal pairs are counted first, since there are few quantities.
    """
    lines = order_lines(spark, root, "price", "quantity")
    pairs = materialize(lines.groupBy(F.col("price").cast("double").alias("price"),
                                      F.col("quantity").cast("double").alias("quantity")).agg(F.count("*").alias("n")))
    ranked = average_ranks(average_ranks(pairs, "price", "price_rank", "n"), "quantity", "quantity_rank", "n")
    pearson = weighted_correlation(pairs, "price", "quantity", "n").select(F.lit("pearson").alias("method"), "r")
    spearman = weighted_correlation(ranked, "price_rank", "quantity_rank", "n").select(F.lit("spearman").alias("method"), "r")
    return pearson.unionByName(spearman)


PRICE_QUANTITY_CORRELATION_SQL = """
WITH l AS (SELECT CAST(price AS DOUBLE) AS p, CAST(quantity AS DOUBLE) AS q FROM order_lines),
r AS (SELECT p, q, rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2.0 AS rp,
             rank() OVER (ORDER BY q) + (count(*) OVER (PARTITION BY q) - 1) / 2.0 AS rq FROM l)
SELECT 'pearson' AS method, corr(p, q) AS r FROM l
UNION ALL SELECT 'spearman', corr(rp, rq) FROM r"""


def order_user_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Full match of order user codes against subscribers."""
    left = (order_lines(spark, root, "user_code").where(F.col("user_code").isNotNull()).distinct()
            .withColumn("in_orders", F.lit(True)))
    right = (read_table(spark, root, "subscribers", "user_code").where(F.col("user_code").isNotNull())
             .withColumn("in_subscribers", F.lit(True)))
    both = left.join(right, "user_code", "full")
    return both.select("user_code", F.coalesce("in_orders", F.lit(False)).alias("in_orders"),
                       F.coalesce("in_subscribers", F.lit(False)).alias("in_subscribers"))


ORDER_USER_RECONCILE_SQL = """
WITH l AS (SELECT DISTINCT user_code FROM order_lines WHERE user_code IS NOT NULL),
r AS (SELECT user_code FROM subscribers WHERE user_code IS NOT NULL)
SELECT coalesce(l.user_code, r.user_code) AS user_code, l.user_code IS NOT NULL AS in_orders,
       r.user_code IS NOT NULL AS in_subscribers
FROM l FULL OUTER JOIN r ON l.user_code = r.user_code"""


def subscriber_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every subscriber with its orders and order lines (0 when none).

    Lines are aggregated per user before the join, so a heavy buyer is one
    row on the join.
    """
    per_user = (order_lines(spark, root, "user_code", "order_code").where(F.col("user_code").isNotNull())
                .groupBy("user_code").agg(F.count_distinct("order_code").alias("orders"),
                                          F.count(F.lit(1)).alias("lines")))
    subs = read_table(spark, root, "subscribers", "uid", "user_code")
    return (subs.join(per_user, "user_code", "left")
            .select("uid", "user_code", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


SUBSCRIBER_ORDER_COUNTS_SQL = """
SELECT s.uid, s.user_code, count(DISTINCT o.order_code) AS orders, count(o.line_id) AS lines
FROM subscribers s LEFT JOIN order_lines o ON o.user_code = s.user_code
GROUP BY s.uid, s.user_code"""


def user_activity_cogroup(spark: SparkSession, root: str) -> DataFrame:
    """Per user code, sorted order codes and rated series side by side."""
    orders = (order_lines(spark, root, "user_code", "order_code").where(F.col("user_code").isNotNull()).distinct()
              .groupBy("user_code").agg(F.sort_array(F.collect_list("order_code")).alias("order_codes")))
    rated = (read_table(spark, root, "ratings", "uid", "series_id")
             .select(F.concat(F.lit("U00"), F.col("uid").cast("string")).alias("user_code"), "series_id").distinct()
             .groupBy("user_code").agg(F.sort_array(F.collect_list("series_id")).alias("series_ids")))
    both = orders.join(rated, "user_code", "full")
    return both.select("user_code",
                       F.coalesce("order_codes", F.array().cast("array<string>")).alias("order_codes"),
                       F.coalesce("series_ids", F.array().cast("array<bigint>")).alias("series_ids"))


USER_ACTIVITY_COGROUP_SQL = """
WITH o AS (SELECT user_code, list_sort(list(DISTINCT order_code)) AS order_codes
           FROM order_lines WHERE user_code IS NOT NULL GROUP BY user_code),
r AS (SELECT 'U00' || CAST(uid AS VARCHAR) AS user_code, list_sort(list(DISTINCT series_id)) AS series_ids
      FROM ratings GROUP BY 1)
SELECT coalesce(o.user_code, r.user_code) AS user_code, coalesce(o.order_codes, []) AS order_codes,
       coalesce(r.series_ids, []) AS series_ids
FROM o FULL OUTER JOIN r ON o.user_code = r.user_code"""


# ----------------------------------------------------------------------------- purchase log

def purchase_records(spark: SparkSession, root: str) -> DataFrame:
    return purchases(read_table(spark, root, "purchase_log", "record_id", "kafka_ts", "value"))


def purchase_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Malformed purchase records counted per reason (field count or price)."""
    from logvane.plans.common import purchase_rejects

    raw = read_table(spark, root, "purchase_log", "record_id", "value")
    return purchase_rejects(raw).groupBy("reason").agg(F.count(F.lit(1)).alias("records"))


PURCHASE_REJECT_COUNTS_SQL = r"""
WITH f AS (SELECT regexp_split_to_array(trim(value), ' +') AS f FROM purchase_log),
r AS (SELECT CASE WHEN len(f) <> 5 THEN 'field_count'
                  WHEN NOT regexp_matches(f[5], '^[0-9]+(\.[0-9]{1,2})?$') THEN 'price' END AS reason FROM f)
SELECT reason, count(*) AS records FROM r WHERE reason IS NOT NULL GROUP BY reason"""


def category_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, exact sum, minimum and maximum of prices per category."""
    return purchase_records(spark, root).groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").cast("decimal(38,2)").alias("total"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def category_price_spread(spark: SparkSession, root: str) -> DataFrame:
    """Mean and standard deviation of prices per category, from sums that tasks merge.

    The sums are exact decimals, so the result does not depend on how the rows are dealt.
    """
    squares = F.sum(F.col("price").cast("decimal(18,2)") * F.col("price"))
    mean = F.col("total") / F.col("orders")
    variance = F.col("squares") / F.col("orders") - mean * mean
    return combine_by_key(
        purchase_records(spark, root), ["category"],
        {"orders": F.count("*"), "total": F.sum("price"), "squares": squares},
        {"orders": F.sum("orders"), "total": F.sum("total").cast("double"), "squares": F.sum("squares").cast("double")},
        {"orders": F.col("orders"), "mean_price": mean, "deviation": F.sqrt(F.greatest(variance, F.lit(0.0)))},
        ["record_id"])


CATEGORY_PRICE_SPREAD_SQL = f"""
WITH {q.PURCHASES_CTE}
SELECT category, count(*) AS orders, avg(CAST(price AS DOUBLE)) AS mean_price,
       stddev_pop(CAST(price AS DOUBLE)) AS deviation
FROM pur GROUP BY category"""


CATEGORY_PRICE_STATS_SQL = f"""
WITH {q.PURCHASES_CTE}
SELECT category, count(*) AS orders, CAST(sum(price) AS DECIMAL(38,2)) AS total,
       min(price) AS min_price, max(price) AS max_price
FROM pur GROUP BY category"""


def category_index(spark: SparkSession, root: str) -> DataFrame:
    """Categories indexed by descending frequency (ties alphabetical), one-hot encoded."""
    from pyspark.ml.feature import OneHotEncoder, StringIndexer
    from pyspark.ml.functions import vector_to_array

    records = purchase_records(spark, root).select("category")
    indexer = StringIndexer(inputCol="category", outputCol="_idx", stringOrderType="frequencyDesc").fit(records)
    freq = records.groupBy("category").agg(F.count(F.lit(1)).alias("frequency"))
    indexed = indexer.transform(freq)
    encoded = OneHotEncoder(inputCol="_idx", outputCol="_vec", dropLast=True).fit(indexed).transform(indexed)
    return encoded.select("category", F.col("_idx").cast("int").alias("idx"), "frequency",
                          vector_to_array("_vec").alias("one_hot"))


CATEGORY_INDEX_SQL = f"""
WITH {q.PURCHASES_CTE},
f AS (SELECT category, count(*) AS frequency FROM pur GROUP BY category),
i AS (SELECT category, CAST(row_number() OVER (ORDER BY frequency DESC, category) - 1 AS INTEGER) AS idx,
             frequency, count(*) OVER () AS k FROM f)
SELECT category, idx, frequency,
       list_transform(range(0, CAST(k - 1 AS BIGINT)), lambda j: CASE WHEN j = idx THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS one_hot
FROM i"""


def revenue_by_province_category(spark: SparkSession, root: str) -> DataFrame:
    recs = purchase_records(spark, root).withColumn("ip_num", ipv4_to_num(F.col("ip")))
    located = locate(recs, spark, root, "ip_num", ["province"])
    return (located.groupBy(province_or_unknown(F.col("province")).alias("province"), "category")
            .agg(F.sum("price").cast("decimal(38,2)").alias("revenue")))


def top_categories_dense(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Top ``n`` categories per province by revenue, dense-ranked globally.

    The global dense rank runs on the survivors only (n rows per province).
    """
    top = top_n_per_group(revenue_by_province_category(spark, root), ["province"],
                          [F.desc("revenue"), F.asc("category")], n, name="sub_rk")
    return top.withColumn("g_rk", F.dense_rank().over(Window.orderBy(F.desc("revenue"))).cast("int")) \
        .select("province", "category", "revenue", "sub_rk", "g_rk")


TOP_CATEGORIES_DENSE_SQL = f"""
WITH {q.PURCHASES_CTE},
l AS (SELECT category, price, {q.ipv4_num('ip')} AS ip_num FROM pur),
v AS (SELECT coalesce(r.province, '{UNKNOWN_PROVINCE}') AS province, l.category,
             CAST(sum(l.price) AS DECIMAL(38,2)) AS revenue
      FROM l LEFT JOIN ip_ranges r ON l.ip_num BETWEEN r.start_num AND r.end_num GROUP BY 1, 2),
s AS (SELECT *, CAST(row_number() OVER (PARTITION BY province ORDER BY revenue DESC, category) AS INTEGER) AS sub_rk
      FROM v)
SELECT province, category, revenue, sub_rk, CAST(dense_rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS g_rk
FROM s WHERE sub_rk <= 2"""


def products_bought_together(spark: SparkSession, root: str, min_orders: int = 3) -> DataFrame:
    """Which product tends to be in an order that holds certain others, from all sets in ``min_orders`` orders or more."""
    from pyspark.ml.fpm import FPGrowth

    baskets = materialize(read_table(spark, root, "order_lines", "order_code", "product").groupBy("order_code")
                          .agg(F.collect_set(F.lower(F.trim("product"))).alias("items")))
    n = baskets.count()
    support = (min_orders - 0.5) / max(n, min_orders)  # half an order below, as the count is rounded up
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=0.0).fit(baskets)
    return model.associationRules.select(
        F.sort_array("antecedent").alias("antecedent"), F.get("consequent", F.lit(0)).alias("consequent"),
        F.round(F.col("support") * n).cast("bigint").alias("orders"), "confidence", "lift")
