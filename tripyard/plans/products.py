"""Shop catalogue: categories, products and their hierarchy.

A product belongs to the category with the same ``productcategoryid``; a NULL
id or an id without a category row belongs to none. Joins are declared and
left to the optimizer: the category table is a small dimension, so Spark's
size statistics pick a broadcast join for it, and a growing product table
is never collected.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.trips import row_text
from tripyard.operators.columns import join_lookup
from tripyard.sources.tables import read_table, register_tables
from tripyard.session import ensure_checkpoint_dir

CATEGORY_PATH_SEPARATOR = " > "

# Tables of the trip and shop data exposed to SQL by name.
SQL_TABLES = ("landing_trips", "yellow_trip_lines", "catalog_products", "product_categories")


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "product_categories"), read_table(spark, root, "catalog_products")


def category_product_counts(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Every category with the number of products belonging to it (0 if none)."""
    counts = products.groupBy("productcategoryid").agg(F.count(F.lit(1)).alias("products"))
    return categories.join(counts, "productcategoryid", "left").select(
        "productcategoryid", "name", F.coalesce(F.col("products"), F.lit(0)).alias("products")
    )


def products_without_category(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose category id is NULL or names no category."""
    return products.join(categories.select("productcategoryid"), "productcategoryid", "left_anti").select(
        "productid", "productcategoryid", "name"
    )


def empty_categories(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Categories no product belongs to (products of subcategories do not count)."""
    return categories.join(products.select("productcategoryid"), "productcategoryid", "left_anti").select(
        "productcategoryid", "name"
    )


def category_paths(categories: DataFrame) -> DataFrame:
    """Each category's root, depth and ' > '-joined name path from the root down.

    Follows parent links until the parent is NULL, names no row, or would revisit a category already on
    the path (so cycles end). Each round joins every path to the path of its next category, which
    doubles it, so the rounds grow with the logarithm of the depth.
    """
    ensure_checkpoint_dir(categories.sparkSession)
    step = lambda id, name: F.array(F.struct(F.col(id).alias("id"), F.col(name).alias("name")))
    paths = categories.select("productcategoryid", step("productcategoryid", "name").alias("way"), F.col("parentproductcategoryid").alias("next"))
    while True:
        onward = paths.select(F.col("productcategoryid").alias("next"), F.col("way").alias("more"), F.col("next").alias("after"))
        joined = paths.join(onward, "next", "left")
        again = F.transform("more", lambda x: F.array_contains(F.col("way")["id"], x["id"]))
        new = F.when(F.exists(again, lambda x: x), F.slice("more", 1, F.array_position(again, True).cast("int") - 1)).otherwise(F.col("more"))
        ended = F.col("more").isNull() | F.exists(again, lambda x: x)
        paths = joined.select(
            "productcategoryid",
            F.when(F.col("more").isNull(), F.col("way")).otherwise(F.concat("way", new)).alias("_way"),
            F.when(~ended, F.col("after")).alias("_next"),
        )
        paths = paths.withColumnsRenamed({"_way": "way", "_next": "next"}).checkpoint()
        if paths.filter(F.col("next").isNotNull()).isEmpty():
            break
    return paths.select(
        F.col("productcategoryid").cast("int"),
        F.element_at("way", -1)["id"].cast("int").alias("root_id"),
        (F.size("way") - 1).alias("depth"),
        F.concat_ws(CATEGORY_PATH_SEPARATOR, F.reverse(F.col("way")["name"])).alias("path"),
    )


def price_stats_by_top_category(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Per root category with products: product count and min, max and mean list price."""
    roots = category_paths(categories).select("productcategoryid", "root_id")
    placed = products.join(roots, "productcategoryid")
    stats = placed.groupBy("root_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.min("listprice").alias("min_price"),
        F.max("listprice").alias("max_price"),
        F.avg("listprice").alias("mean_price"),
    )
    names = categories.select(F.col("productcategoryid").alias("root_id"), F.col("name").alias("root_name"))
    return stats.join(names, "root_id").select("root_id", "root_name", "products", "min_price", "max_price", "mean_price")


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Outer white space removed, Unicode NFC form, lower case by Unicode rules."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()).lower())


def duplicate_product_names(products: DataFrame) -> DataFrame:
    """Name keys shared by two or more products, with their count and smallest product id."""
    keyed = products.select(name_key(F.col("name")).alias("name_key"), "productid")
    groups = keyed.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("products"), F.min("productid").alias("first_productid")
    )
    return groups.filter(F.col("products") >= 2)


def category_product_pairs(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Every (category name, product name) pair of equal category id; repeats multiply."""
    return join_lookup(
        products, categories, "productcategoryid", {"categoryname": "right.name", "productname": "left.name"}
    )


def category_products(categories: DataFrame, products: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` category and product name pairs (any ``n`` of them)."""
    return category_product_pairs(categories, products).limit(n)


def product_row_text(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Each category and product pair as one line: names joined by a space, NULL printed as 'None'."""
    pairs = category_product_pairs(categories, products)
    return pairs.select(row_text([F.col("categoryname"), F.col("productname")]).alias("row_text"))


def table_row_counts(spark: SparkSession, root: str, names=SQL_TABLES) -> DataFrame:
    """Register every table of the folder under its name and count each one's rows in SQL."""
    registered = register_tables(spark, root, names)
    query = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in registered
    )
    return spark.sql(query)


def run_category_product_counts(spark: SparkSession, root: str) -> DataFrame:
    return category_product_counts(*_tables(spark, root))


def run_products_without_category(spark: SparkSession, root: str) -> DataFrame:
    return products_without_category(*_tables(spark, root))


def run_empty_categories(spark: SparkSession, root: str) -> DataFrame:
    return empty_categories(*_tables(spark, root))


def run_category_paths(spark: SparkSession, root: str) -> DataFrame:
    return category_paths(_tables(spark, root)[0])


def run_price_stats_by_top_category(spark: SparkSession, root: str) -> DataFrame:
    return price_stats_by_top_category(*_tables(spark, root))


def run_duplicate_product_names(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_product_names(_tables(spark, root)[1])


def run_category_products(spark: SparkSession, root: str) -> DataFrame:
    return category_products(*_tables(spark, root))


def run_product_row_text(spark: SparkSession, root: str) -> DataFrame:
    return product_row_text(*_tables(spark, root))


def run_sql_over_tables(spark: SparkSession, root: str) -> DataFrame:
    return table_row_counts(spark, root)


# ---------------------------------------------------------------------------
# Check SQL (DuckDB, over the tables registered as views under their names)

CATEGORY_PRODUCT_COUNTS_SQL = """
SELECT c.productcategoryid, c.name, count(p.productid) AS products
FROM product_categories c LEFT JOIN catalog_products p ON p.productcategoryid = c.productcategoryid
GROUP BY c.productcategoryid, c.name"""

PRODUCTS_WITHOUT_CATEGORY_SQL = """
SELECT p.productid, p.productcategoryid, p.name FROM catalog_products p
WHERE NOT EXISTS (SELECT 1 FROM product_categories c WHERE c.productcategoryid = p.productcategoryid)"""

EMPTY_CATEGORIES_SQL = """
SELECT c.productcategoryid, c.name FROM product_categories c
WHERE NOT EXISTS (SELECT 1 FROM catalog_products p WHERE p.productcategoryid = c.productcategoryid)"""

_CATEGORY_WALK = """
WITH RECURSIVE walk(productcategoryid, cur, parent, depth, seen, path) AS (
  SELECT productcategoryid, productcategoryid, parentproductcategoryid, 0, [productcategoryid], name
  FROM product_categories
  UNION ALL
  SELECT w.productcategoryid, c.productcategoryid, c.parentproductcategoryid, w.depth + 1,
         list_append(w.seen, c.productcategoryid), c.name || ' > ' || w.path
  FROM walk w JOIN product_categories c ON c.productcategoryid = w.parent
  WHERE NOT list_contains(w.seen, c.productcategoryid)),
paths AS (
  SELECT productcategoryid, arg_max(cur, depth) AS root_id, CAST(max(depth) AS INTEGER) AS depth,
         arg_max(path, depth) AS path
  FROM walk GROUP BY productcategoryid)"""

CATEGORY_PATHS_SQL = _CATEGORY_WALK + "\nSELECT productcategoryid, root_id, depth, path FROM paths"

PRICE_STATS_BY_TOP_CATEGORY_SQL = _CATEGORY_WALK + """
SELECT t.root_id, r.name AS root_name, count(*) AS products, min(p.listprice) AS min_price,
       max(p.listprice) AS max_price, avg(p.listprice) AS mean_price
FROM catalog_products p JOIN paths t ON t.productcategoryid = p.productcategoryid
JOIN product_categories r ON r.productcategoryid = t.root_id
GROUP BY t.root_id, r.name"""

DUPLICATE_PRODUCT_NAMES_SQL = """
SELECT name_key, count(*) AS products, min(productid) AS first_productid
FROM (SELECT lower(nfc_normalize(regexp_replace(name, '^\\s+|\\s+$', '', 'g'))) AS name_key, productid
      FROM catalog_products) k
GROUP BY name_key HAVING count(*) >= 2"""

PRODUCT_ROW_TEXT_SQL = """
SELECT coalesce(c.name, 'None') || ' ' || coalesce(p.name, 'None') AS row_text
FROM catalog_products p JOIN product_categories c ON c.productcategoryid = p.productcategoryid"""

SQL_OVER_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in SQL_TABLES
)
