"""Sales star schema: staged orders, customer dimension, sales fact and data tests.

Seeds (customers, products, orders) are loaded as typed source tables;
the staging model types the orders strictly; the dimension hashes a
surrogate key; the fact joins orders to products and recomputes the key.
Models are exposed as temporary views so later SQL can read them by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from etlcraft.functions.hashing import surrogate_key
from etlcraft.operators.ordering import top_n
from etlcraft.operators.projection import cast_strict
from etlcraft.operators.quality import (
    check_relationships,
    check_suite,
    check_unique,
    count_failures,
    row_checks,
)
from etlcraft.session import materialize, new_work_location
from etlcraft.sinks.versions import VersionedDataset
from etlcraft.sources.tables import read_table

# Declared types of the seed files, for loading them from CSV.
SEED_SCHEMAS = {
    "raw_customers": T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("customer_name", T.StringType()),
                                   T.StructField("city", T.StringType())]),
    "raw_products": T.StructType([T.StructField("product_id", T.StringType()), T.StructField("product_name", T.StringType()),
                                  T.StructField("price", T.LongType())]),
    "raw_orders": T.StructType([T.StructField("order_id", T.StringType()), T.StructField("customer_id", T.StringType()),
                                T.StructField("product_id", T.StringType()), T.StructField("order_date", T.StringType()),
                                T.StructField("quantity", T.StringType())]),
}


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Typed orders: ids and quantity as bigint, the date parsed from yyyy-MM-dd.

    Casting is strict: a value that does not convert fails the job.  The
    product id is kept exactly as loaded.
    """
    typed = cast_strict(raw_orders, {"order_id": "bigint", "customer_id": "bigint", "order_date": "date", "quantity": "bigint"},
                        {"order_date": "yyyy-MM-dd"})
    return typed.select("order_id", "customer_id", "product_id", "order_date", "quantity")


def customer_dimension(raw_customers: DataFrame) -> DataFrame:
    """One row per customer row, with no deduplication, and its hashed surrogate key."""
    return raw_customers.select(surrogate_key("customer_id").alias("customer_sk"), F.col("customer_id").cast("bigint").alias("customer_id"),
                                "customer_name", "city")


def sales_fact(stg_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each order joined to its product (exact id match), with key and amount.

    Orders whose product is unknown drop out.  Spark chooses the join: the
    product side is broadcast when adaptive execution measures it small,
    otherwise a sort-merge join whose hot product partitions are split.
    """
    priced = stg_orders.join(products.select("product_id", "price"), "product_id", "inner")
    return priced.select(
        "order_id",
        surrogate_key("customer_id").alias("customer_sk"),
        "product_id",
        "order_date",
        "quantity",
        (F.col("quantity") * F.col("price")).cast("bigint").alias("total_amount"),
    )


def sales_tests(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """The star schema's eight data tests, one row each, all reported even if some fail."""
    fact_rows = row_checks([
        ("fact_sales_order_id_not_null", F.col("order_id").isNull()),
        ("fact_sales_customer_sk_not_null", F.col("customer_sk").isNull()),
        ("fact_sales_total_amount_not_null", F.col("total_amount").isNull()),
        ("assert_total_amount_is_positive", F.col("total_amount") <= 0),
    ], fact, "test_name")
    dim_rows = row_checks([("dim_customers_customer_sk_not_null", F.col("customer_sk").isNull())], dim, "test_name")
    keyed = [
        count_failures("dim_customers_customer_sk_unique", check_unique(dim, "customer_sk"), "test_name"),
        count_failures("fact_sales_order_id_unique", check_unique(fact, "order_id"), "test_name"),
        count_failures("fact_sales_customer_sk_relationships", check_relationships(fact, "customer_sk", dim, "customer_sk"), "test_name"),
    ]
    return check_suite([dim_rows, fact_rows, *keyed], "test_name")


def judge_facts(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Each distinct fact row with the fact tests that it fails, comma-joined, or null if it passes all.

    Of several different rows with one order id, all fail the test for unique ids.
    """
    rows = fact.distinct()
    shared = rows.where("order_id IS NOT NULL").groupBy("order_id").agg(F.count(F.lit(1)).alias("__rows")).where("__rows > 1")
    known = dim.select("customer_sk").where("customer_sk IS NOT NULL").distinct().withColumn("__known", F.lit(True))
    joined = rows.join(shared, "order_id", "left").join(known, "customer_sk", "left")
    tests = [
        ("assert_total_amount_is_positive", F.col("total_amount") <= 0),
        ("fact_sales_customer_sk_not_null", F.col("customer_sk").isNull()),
        ("fact_sales_customer_sk_relationships", F.col("customer_sk").isNotNull() & F.col("__known").isNull()),
        ("fact_sales_order_id_not_null", F.col("order_id").isNull()),
        ("fact_sales_order_id_unique", F.col("__rows").isNotNull()),
        ("fact_sales_total_amount_not_null", F.col("total_amount").isNull()),
    ]
    failed = F.array_join(F.array(*[F.when(failing, name) for name, failing in tests]), ",")
    return joined.select(*fact.columns, F.nullif(failed, F.lit("")).alias("failed_tests"))


def orders_without_product(stg_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders the fact silently drops: their product id matches no product."""
    return stg_orders.join(products.select("product_id"), "product_id", "left_anti").select("order_id", "product_id")


def customers_without_orders(dim: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Dimension rows whose customer id appears in no order."""
    buyers = stg_orders.where(F.col("customer_id").isNotNull()).select("customer_id")
    return dim.join(buyers, "customer_id", "left_anti").select("customer_sk", "customer_id", "customer_name", "city")


def sales_by_city_month(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Revenue, units and orders per customer city and calendar month.

    Facts are first summed per (customer key, month) - an exact rewrite,
    since every dimension row matching a key repeats the same sums - so the
    join to the dimension and the final grouping see one row per customer
    and month instead of one per order.
    """
    month = F.trunc("order_date", "month").cast("date")
    per_key = (fact.where(F.col("customer_sk").isNotNull())
               .groupBy("customer_sk", month.alias("month"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"), F.sum("total_amount").alias("revenue")))
    joined = per_key.join(dim.select("customer_sk", "city"), "customer_sk", "inner")
    return joined.groupBy("city", "month").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
    )


def product_sales_summary(stg_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: fact rows, units and revenue; unordered products get zeros.

    Orders are summed per product before meeting the product table (partial
    aggregation absorbs the hot product), and revenue is price times the
    summed quantity - equal to summing each order's amount.
    """
    per_product = stg_orders.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"))
    joined = products.join(per_product, "product_id", "left")
    return joined.select(
        "product_id", "product_name", "price",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("price") * F.col("units"), F.lit(0)).cast("bigint").alias("revenue"),
    )


def customer_retention(fact: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought again in each month up to the last one.

    Purchases are facts with a customer and a positive amount.  They are first
    reduced to a customer's distinct months, so neither a busy customer nor a
    busy month gathers its orders in one task.  Months in which nobody of a
    cohort returned have a row too.
    """
    month = F.trunc("order_date", "month").cast("date")
    bought = fact.where("customer_sk IS NOT NULL AND total_amount > 0 AND order_date IS NOT NULL")
    months = bought.groupBy("customer_sk").agg(F.min(month).alias("cohort_month"), F.collect_set(month).alias("__months"))
    active = materialize(months.select("cohort_month", F.explode("__months").alias("__month"))
                         .groupBy("cohort_month", "__month").agg(F.count(F.lit(1)).alias("active")), "active-customers")
    last = active.agg(F.max("__month")).first()[0]
    cohorts = active.where("cohort_month = __month").select("cohort_month", F.col("active").alias("customers"))
    every = F.explode(F.sequence("cohort_month", F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("__month")
    rows = cohorts.select("cohort_month", "customers", every).join(active, ["cohort_month", "__month"], "left")
    return rows.select("cohort_month", F.months_between("__month", "cohort_month").cast("int").alias("month_no"), "customers",
                       F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
                       (F.coalesce("active", F.lit(0)) / F.col("customers")).alias("retention"))


def top_customers_by_revenue(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customer keys with the highest revenue, ties broken by key."""
    per_customer = (fact.where(F.col("customer_sk").isNotNull()).groupBy("customer_sk")
                    .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("bigint").alias("revenue"),
                         F.count(F.lit(1)).alias("orders")))
    ranked = top_n(per_customer, [F.col("revenue").desc(), F.col("customer_sk").asc()], n, "position")
    return ranked.select(F.col("position").cast("int").alias("position"), "customer_sk", "revenue", "orders")


def duplicate_customer_keys(dim: DataFrame) -> DataFrame:
    """Surrogate keys loaded more than once, with how many cities and names they carry."""
    return (dim.where(F.col("customer_sk").isNotNull()).groupBy("customer_sk")
            .agg(F.min("customer_id").alias("customer_id"), F.count(F.lit(1)).alias("occurrences"),
                 F.count_distinct("city").alias("cities"), F.count_distinct("customer_name").alias("names"))
            .where(F.col("occurrences") > 1))


def orphan_sales_customers(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts whose non-null customer key has no dimension row."""
    return check_relationships(fact, "customer_sk", dim, "customer_sk").select("order_id", "customer_sk", "total_amount")


def nonpositive_sales_rows(fact: DataFrame) -> DataFrame:
    """Facts with a zero or negative amount; a null amount passes."""
    return fact.where(F.col("total_amount") <= 0).select("order_id", "total_amount")


def incomplete_sales_rows(fact: DataFrame) -> DataFrame:
    """Facts with a null order id, customer key or amount, naming the null columns."""
    cols = ["order_id", "customer_sk", "total_amount"]
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    cond = F.col("order_id").isNull() | F.col("customer_sk").isNull() | F.col("total_amount").isNull()
    return fact.where(cond).select(*cols, missing.alias("missing"))


# --- jobs over stored tables -------------------------------------------------

def _models(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    orders = stage_orders(read_table(spark, tables_dir, "raw_orders"))
    products = read_table(spark, tables_dir, "raw_products")
    dim = customer_dimension(read_table(spark, tables_dir, "raw_customers"))
    fact = sales_fact(orders, products)
    return orders, products, dim, fact


def expose_orders(raw_orders: DataFrame) -> DataFrame:
    """Typed staging copy of the order seed, exposed as the view ``stg_orders``."""
    df = stage_orders(raw_orders)
    df.createOrReplaceTempView("stg_orders")
    return df


def stg_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expose_orders(read_table(spark, tables_dir, "raw_orders"))


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension, exposed as the view ``dim_customers``."""
    df = customer_dimension(read_table(spark, tables_dir, "raw_customers"))
    df.createOrReplaceTempView("dim_customers")
    return df


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales fact, exposed as the view ``fact_sales``."""
    df = _models(spark, tables_dir)[3]
    df.createOrReplaceTempView("fact_sales")
    return df


def customer_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_retention(fact_sales(spark, tables_dir))


def sales_facts_publish(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Publish the sales facts that pass their tests and set the others aside; returns all, with the tests they fail.

    They go to datasets below ``output``: ``fact_sales`` and ``quarantine``.
    """
    out = output or new_work_location(spark, "sales")
    judged = materialize(judge_facts(dim_customers(spark, tables_dir), fact_sales(spark, tables_dir)), "judged-facts")
    VersionedDataset(spark, f"{out}/quarantine").replace(judged.where("failed_tests IS NOT NULL"))
    VersionedDataset(spark, f"{out}/fact_sales").replace(judged.where("failed_tests IS NULL").drop("failed_tests"))
    return judged


def sales_data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data tests, over models that are built once and stored."""
    _, _, dim, fact = _models(spark, tables_dir)
    keys = materialize(dim.select("customer_sk"), "dim-keys")
    return sales_tests(keys, materialize(fact.select("order_id", "customer_sk", "total_amount"), "fact-sales"))


def orders_without_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, products, _, _ = _models(spark, tables_dir)
    return orders_without_product(orders, products)


def customers_without_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, _, dim, _ = _models(spark, tables_dir)
    return customers_without_orders(dim, orders)


def sales_by_city_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, dim, fact = _models(spark, tables_dir)
    return sales_by_city_month(fact, dim)


def product_sales_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, products, _, _ = _models(spark, tables_dir)
    return product_sales_summary(orders, products)


def top_customers_by_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_customers_by_revenue(_models(spark, tables_dir)[3])


def duplicate_customer_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_customer_keys(_models(spark, tables_dir)[2])


def orphan_sales_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, dim, fact = _models(spark, tables_dir)
    return orphan_sales_customers(fact, dim)


def nonpositive_sales_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nonpositive_sales_rows(_models(spark, tables_dir)[3])


def incomplete_sales_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incomplete_sales_rows(_models(spark, tables_dir)[3])


# --- expected results as SQL (DuckDB) -------------------------------------------------

_MODELS_SQL = """
WITH stg AS (
  SELECT CAST(order_id AS BIGINT) AS order_id, CAST(customer_id AS BIGINT) AS customer_id, product_id,
         CAST(order_date AS DATE) AS order_date, CAST(quantity AS BIGINT) AS quantity
  FROM raw_orders),
dim AS (
  SELECT md5(CAST(customer_id AS VARCHAR)) AS customer_sk, customer_id, customer_name, city FROM raw_customers),
fact AS (
  SELECT o.order_id, md5(CAST(o.customer_id AS VARCHAR)) AS customer_sk, o.product_id, o.order_date, o.quantity,
         o.quantity * p.price AS total_amount
  FROM stg o JOIN raw_products p ON o.product_id = p.product_id)
"""

STG_ORDERS_SQL = _MODELS_SQL + "SELECT * FROM stg"
DIM_CUSTOMERS_SQL = _MODELS_SQL + "SELECT * FROM dim"
FACT_SALES_SQL = _MODELS_SQL + "SELECT * FROM fact"

CUSTOMER_RETENTION_SQL = _MODELS_SQL + """
, bought AS (SELECT DISTINCT customer_sk, CAST(date_trunc('month', order_date) AS DATE) AS month FROM fact
             WHERE customer_sk IS NOT NULL AND total_amount > 0),
firsts AS (SELECT customer_sk, min(month) AS cohort_month FROM bought GROUP BY 1),
cohorts AS (SELECT cohort_month, count(*) AS customers FROM firsts GROUP BY 1),
months AS (SELECT *, unnest(range(0, datediff('month', cohort_month, (SELECT max(month) FROM bought)) + 1)) AS month_no FROM cohorts),
active AS (SELECT cohort_month, datediff('month', cohort_month, month) AS month_no, count(*) AS active
           FROM bought JOIN firsts USING (customer_sk) GROUP BY 1, 2)
SELECT m.cohort_month, m.month_no, m.customers, coalesce(a.active, 0) AS active, coalesce(a.active, 0) / m.customers AS retention
FROM months m LEFT JOIN active a USING (cohort_month, month_no)
"""

SALES_FACTS_PUBLISH_SQL = _MODELS_SQL + """
, facts AS (SELECT DISTINCT * FROM fact)
SELECT f.*, nullif(concat_ws(',',
    CASE WHEN total_amount <= 0 THEN 'assert_total_amount_is_positive' END,
    CASE WHEN customer_sk IS NULL THEN 'fact_sales_customer_sk_not_null' END,
    CASE WHEN customer_sk IS NOT NULL AND customer_sk NOT IN (SELECT customer_sk FROM dim WHERE customer_sk IS NOT NULL)
         THEN 'fact_sales_customer_sk_relationships' END,
    CASE WHEN order_id IS NULL THEN 'fact_sales_order_id_not_null' END,
    CASE WHEN order_id IS NOT NULL AND count(*) OVER (PARTITION BY order_id) > 1 THEN 'fact_sales_order_id_unique' END,
    CASE WHEN total_amount IS NULL THEN 'fact_sales_total_amount_not_null' END), '') AS failed_tests
FROM facts f
"""

SALES_DATA_TESTS_SQL = _MODELS_SQL + """
, counts AS (
  SELECT 'dim_customers_customer_sk_unique' AS test_name,
         (SELECT count(*) FROM (SELECT customer_sk FROM dim WHERE customer_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'dim_customers_customer_sk_not_null', (SELECT count(*) FROM dim WHERE customer_sk IS NULL)
  UNION ALL SELECT 'fact_sales_order_id_unique',
         (SELECT count(*) FROM (SELECT order_id FROM fact WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_sales_order_id_not_null', (SELECT count(*) FROM fact WHERE order_id IS NULL)
  UNION ALL SELECT 'fact_sales_customer_sk_not_null', (SELECT count(*) FROM fact WHERE customer_sk IS NULL)
  UNION ALL SELECT 'fact_sales_total_amount_not_null', (SELECT count(*) FROM fact WHERE total_amount IS NULL)
  UNION ALL SELECT 'fact_sales_customer_sk_relationships',
         (SELECT count(*) FROM fact f WHERE f.customer_sk IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM dim d WHERE d.customer_sk = f.customer_sk))
  UNION ALL SELECT 'assert_total_amount_is_positive', (SELECT count(*) FROM fact WHERE total_amount <= 0))
SELECT test_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM counts
"""

ORDERS_WITHOUT_PRODUCT_SQL = _MODELS_SQL + """
SELECT order_id, product_id FROM stg s
WHERE NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = s.product_id)
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = _MODELS_SQL + """
SELECT customer_sk, customer_id, customer_name, city FROM dim d
WHERE NOT EXISTS (SELECT 1 FROM stg s WHERE s.customer_id IS NOT NULL AND s.customer_id = d.customer_id)
"""

SALES_BY_CITY_MONTH_SQL = _MODELS_SQL + """
SELECT d.city, CAST(date_trunc('month', f.order_date) AS DATE) AS month, count(*) AS orders,
       CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(f.total_amount), 0) AS BIGINT) AS revenue
FROM fact f JOIN dim d ON f.customer_sk = d.customer_sk
GROUP BY 1, 2
"""

PRODUCT_SALES_SUMMARY_SQL = _MODELS_SQL + """
SELECT p.product_id, p.product_name, p.price, count(f.product_id) AS orders,
       CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(f.total_amount), 0) AS BIGINT) AS revenue
FROM raw_products p LEFT JOIN fact f ON f.product_id = p.product_id
GROUP BY 1, 2, 3
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = _MODELS_SQL + """
, per AS (SELECT customer_sk, CAST(coalesce(sum(total_amount), 0) AS BIGINT) AS revenue, count(*) AS orders
          FROM fact WHERE customer_sk IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_sk) AS INTEGER) AS position, customer_sk, revenue, orders
FROM per ORDER BY revenue DESC, customer_sk LIMIT 10
"""

DUPLICATE_CUSTOMER_KEYS_SQL = _MODELS_SQL + """
SELECT customer_sk, min(customer_id) AS customer_id, count(*) AS occurrences,
       count(DISTINCT city) AS cities, count(DISTINCT customer_name) AS names
FROM dim WHERE customer_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

ORPHAN_SALES_CUSTOMERS_SQL = _MODELS_SQL + """
SELECT order_id, customer_sk, total_amount FROM fact f
WHERE customer_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim d WHERE d.customer_sk = f.customer_sk)
"""

NONPOSITIVE_SALES_ROWS_SQL = _MODELS_SQL + "SELECT order_id, total_amount FROM fact WHERE total_amount <= 0"

INCOMPLETE_SALES_ROWS_SQL = _MODELS_SQL + """
SELECT order_id, customer_sk, total_amount,
       concat_ws(',', CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN customer_sk IS NULL THEN 'customer_sk' END,
                 CASE WHEN total_amount IS NULL THEN 'total_amount' END) AS missing
FROM fact WHERE order_id IS NULL OR customer_sk IS NULL OR total_amount IS NULL
"""
