"""Gold builds: the customer and product dimensions and the sales fact.

Dimensions get dense surrogate keys in a fixed order (``operators.sequence``)
and must be stored before the fact is keyed, so the fact and every later
reader see the same keys. Sales lines reach the dimensions through key maps
(one key per natural key), never by joining to a dimension directly: a
dimension can hold several rows per natural key and a direct join would
multiply revenue.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text
from ..operators.lookup import fanout_left_join, hot_keys, lookup_join, possible_matches
from ..operators.ordering import asc
from ..operators.sequence import dense_key
from ..sources.schemas import GOLD, conform
from .silver import load_time

UNKNOWN_CUSTOMER = "unknown_customer"
UNKNOWN_PRODUCT = "unknown_product"


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers enriched with ERP birth date, gender and country, without keys.

    Both ERP tables join on the untrimmed customer number; repeated ERP ids
    multiply a customer on purpose (every match is a row). The joins are
    built so that an ERP id with a huge number of rows, or many customers
    without a number, are still split over many tasks.
    """
    c = customers.alias("c")
    d = demographics.select(F.col("cid").alias("d_cid"), "bdate", F.col("gen").alias("d_gen"))
    loc = locations.select(F.col("cid").alias("l_cid"), F.col("cntry").alias("l_cntry"))
    enriched = fanout_left_join(fanout_left_join(c, d, "cst_key", "d_cid"), loc, "cst_key",
                                "l_cid", left_keys=customers)
    crm_gender = F.col("cst_gndr")
    return enriched.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        text.default_blank("l_cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        F.when(crm_gender != text.NOT_AVAILABLE, crm_gender)
        .otherwise(text.default_blank("d_gen")).alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                  load_ts=None, num_partitions: int | None = None) -> DataFrame:
    """The rows of ``customer_rows``, numbered by customer id, country, gender, birth date.

    Rows equal in these are equal throughout.
    """
    keyed = dense_key(
        customer_rows(customers, demographics, locations),
        [asc("customer_id"), asc("country"), asc("gender"), asc("birthdate")],
        "customer_key",
        num_partitions=num_partitions,
    )
    return conform(keyed.withColumn("dwh_create_date", load_time(load_ts)),
                   GOLD["dim_customers"])


def current_product_versions(products: DataFrame) -> DataFrame:
    """Silver product versions with no end date, repeats kept."""
    return products.where(F.col("prd_end_dt").isNull()).select(
        "prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt"
    )


def dim_products(products: DataFrame, categories: DataFrame, load_ts=None,
                 num_partitions: int | None = None) -> DataFrame:
    """Current product versions with their ERP category.

    The category list is a small fixed reference table; the planner
    broadcasts it when its measured size allows, otherwise it shuffles.
    """
    cats = categories.select(F.col("id").alias("c_id"), "cat", "subcat", "maintenance")
    joined = current_product_versions(products).join(
        cats, F.col("cat_id") == F.col("c_id"), "left"
    )
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        text.default_blank("cat").alias("category"),
        text.default_blank("subcat").alias("subcategory"),
        text.default_blank("maintenance").alias("maintenance"),
        text.default_zero("prd_cost").cast("int").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    keyed = dense_key(
        rows,
        [asc("start_date"), asc("product_number"), asc("product_id"), asc("category"),
         asc("subcategory"), asc("maintenance"), asc("product_name"), asc("category_id"),
         asc("cost"), asc("product_line")],
        "product_key",
        num_partitions=num_partitions,
    )
    return conform(keyed.withColumn("dwh_create_date", load_time(load_ts)),
                   GOLD["dim_products"])


def customer_key_map(dim: DataFrame) -> DataFrame:
    """One key per customer id: the largest of its dimension rows."""
    return dim.groupBy("customer_id").agg(F.max("customer_key").alias("customer_key"))


def product_key_map(dim: DataFrame) -> DataFrame:
    """One key per product number (NULL is one value): the largest key."""
    return dim.groupBy("product_number").agg(F.max("product_key").alias("product_key"))


def sales_hot_keys(sales: DataFrame, detect_hot_keys: bool = True):
    """Hot customer ids and product numbers of ``sales``, with their salts."""
    if not detect_hot_keys:
        return {}, {}
    return hot_keys(sales, ["sls_cust_id", "sls_prd_key"])


def resolve_with_maps(sales: DataFrame, cmap: DataFrame, pmap: DataFrame,
                      detect_hot_keys: bool = True, hot=None) -> DataFrame:
    """Silver sales lines with ``customer_key`` and ``product_key`` (NULL when unknown).

    Customer ids match by plain equality (NULL matches nothing); product
    numbers match NULL-safely and exactly. Both lookups are salted for hot
    keys (``operators.lookup``), so one dominant customer or product does
    not pile into one task. ``hot`` is the pair of hot keys from ``sales_hot_keys``, found here when not given.
    Products come first: callers that need no product number then do not
    move it through the shuffle by customer.
    """
    cust_hot, prod_hot = hot if hot is not None else sales_hot_keys(sales, detect_hot_keys)
    with_product = lookup_join(sales, pmap, "sls_prd_key", "product_number",
                               null_safe=True, hot=prod_hot).drop("product_number")
    return lookup_join(with_product, cmap, "sls_cust_id", "customer_id",
                       null_safe=False, hot=cust_hot).drop("customer_id")


def resolve_keys(sales: DataFrame, customers_dim: DataFrame, products_dim: DataFrame,
                 detect_hot_keys: bool = True) -> DataFrame:
    """Key silver sales lines against the stored dimensions through the key maps."""
    return resolve_with_maps(sales, customer_key_map(customers_dim),
                             product_key_map(products_dim), detect_hot_keys)


def fact_rows(resolved: DataFrame, load_ts=None) -> DataFrame:
    """Keyed lines as fact rows, with a unique ``sale_key``."""
    kept = resolved.where(F.col("customer_key").isNotNull() & F.col("product_key").isNotNull())
    # Keying scatters the lines; in order of time they take less room when stored.
    out = kept.sortWithinPartitions("sls_order_dt", "sls_ord_num").select(
        (F.monotonically_increasing_id() + F.lit(1)).alias("sale_key"),
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        load_time(load_ts).alias("dwh_create_date"),
    )
    return conform(out, GOLD["fact_sales"])


def rejected_rows(resolved: DataFrame, load_ts=None) -> DataFrame:
    """Keyed lines that lack a key, tagged with why (customer tested first)."""
    missing = resolved.where(F.col("customer_key").isNull() | F.col("product_key").isNull())
    out = missing.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
        "sls_due_dt", "sls_sales", "sls_quantity", "sls_price",
        F.when(F.col("customer_key").isNull(), F.lit(UNKNOWN_CUSTOMER))
        .otherwise(F.lit(UNKNOWN_PRODUCT)).alias("reason"),
        load_time(load_ts).alias("dwh_create_date"),
    )
    return conform(out, GOLD["rejected_sales"])


def unknown_key_lines(sales: DataFrame, cmap: DataFrame, pmap: DataFrame,
                      load_ts=None, hot=None) -> DataFrame:
    """The lines ``resolve_with_maps`` leaves unkeyed, without keying every line.

    The distinct customer ids and product numbers of the sales lines (map-
    side aggregates of one column each) are anti-joined to the key maps,
    giving the unknown ids and numbers. Only lines that may hold one of them
    (``possible_matches``) are shuffled: salted lookups into those sets (each
    holds a key once) flag them, so NULL and hot keys stay spread when the
    sets are too large to broadcast. Same rows and reasons as filtering the
    keyed lines.
    """
    cust_hot, prod_hot = hot if hot is not None else sales_hot_keys(sales)
    # NULL is an unknown customer, whatever the key map holds.
    ids = sales.select(F.col("sls_cust_id").alias("_id")).distinct()
    unknown_ids = ids.join(cmap, F.col("_id") == F.col("customer_id"), "left_anti")
    numbers = sales.select(F.col("sls_prd_key").alias("_pk")).distinct()
    unknown_numbers = numbers.join(
        pmap, F.col("_pk").eqNullSafe(F.col("product_number")), "left_anti")
    suspects = possible_matches(sales, {"sls_cust_id": unknown_ids, "sls_prd_key": unknown_numbers})
    flagged = lookup_join(
        lookup_join(suspects, unknown_ids.withColumn("_uc", F.lit(True)), "sls_cust_id", "_id", hot=cust_hot),
        unknown_numbers.withColumn("_up", F.lit(True)), "sls_prd_key", "_pk", null_safe=True, hot=prod_hot)
    no_customer = F.col("sls_cust_id").isNull() | F.col("_uc").isNotNull()
    no_product = F.col("_up").isNotNull()
    out = flagged.where(no_customer | no_product).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
        "sls_due_dt", "sls_sales", "sls_quantity", "sls_price",
        F.when(no_customer, F.lit(UNKNOWN_CUSTOMER)).otherwise(F.lit(UNKNOWN_PRODUCT))
        .alias("reason"),
        load_time(load_ts).alias("dwh_create_date"),
    )
    return conform(out, GOLD["rejected_sales"])


def orphan_report(rejected: DataFrame) -> DataFrame:
    """Skipped lines and distinct unknown customers and products; zeros when none.

    A line lacking both keys counts only as an unknown customer. NULL counts
    as one distinct unknown value.
    """
    is_cust = F.col("reason") == UNKNOWN_CUSTOMER
    is_prod = F.col("reason") == UNKNOWN_PRODUCT

    def distinct_with_null(flag, c):
        values = F.count_distinct(F.when(flag, F.col(c)))
        has_null = F.max(F.when(flag & F.col(c).isNull(), 1).otherwise(0))
        return (values + F.coalesce(has_null, F.lit(0))).cast("long")

    return rejected.agg(
        F.count(F.lit(1)).cast("long").alias("skipped"),
        distinct_with_null(is_cust, "sls_cust_id").alias("missing_customers"),
        distinct_with_null(is_prod, "sls_prd_key").alias("missing_products"),
    )


def star_view(fact: DataFrame, products_dim: DataFrame, customers_dim: DataFrame,
              detect_hot_keys: bool = True) -> DataFrame:
    """Each fact line with its product and customer attributes.

    Dimension keys are unique, so each fact row yields one row. Both joins
    are salted lookups so a dominant customer or product stays balanced.
    Customers come first: there are more of them, so theirs is the join that
    shuffles every line, and it then moves no product attributes.
    """
    p = products_dim.select("product_key", "product_number", "product_name", "category",
                            "subcategory", "product_line")
    c = customers_dim.select("customer_key", "customer_id", "first_name", "last_name",
                             "country", "gender", "marital_status")
    f = fact.select("order_number", "order_date", "shipping_date", "due_date", "sales_amount",
                    "quantity", "price", "product_key", "customer_key")
    hot_p, hot_c = hot_keys(f, ["product_key", "customer_key"]) if detect_hot_keys else ({}, {})
    with_c = lookup_join(f, c, "customer_key", "customer_key", how="inner", hot=hot_c)
    with_p = lookup_join(with_c, p, "product_key", "product_key", how="inner", hot=hot_p)
    return with_p.select(
        "order_number", "order_date", "shipping_date", "due_date", "sales_amount", "quantity",
        "price", "product_key", "product_number", "product_name", "category", "subcategory",
        "product_line", "customer_key", "customer_id", "first_name", "last_name", "country",
        "gender", "marital_status",
    )


def _key_faults(df: DataFrame, key: str) -> DataFrame:
    """Rows that share a key, and rows without one."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    has_key = F.col(key).isNotNull()
    faults = per_key.agg(F.sum(F.when(has_key & (F.col("_n") > 1), F.col("_n"))).alias("repeated"),
                         F.sum(F.when(~has_key, F.col("_n"))).alias("absent"))
    return faults.select(F.inline(F.array(
        F.struct(F.lit(f"{key}_unique").alias("check"),
                 F.coalesce("repeated", F.lit(0)).cast("long").alias("violations")),
        F.struct(F.lit(f"{key}_not_null").alias("check"),
                 F.coalesce("absent", F.lit(0)).cast("long").alias("violations")))))


def _missing_refs(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    # Pre-aggregate the fact per key so a hot key is one row before the join.
    per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    absent = per_key.join(dim.select(key), key, "left_anti")
    return absent.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))


def key_integrity_check(customers_dim: DataFrame, products_dim: DataFrame,
                        fact: DataFrame, sale_keys: bool = True) -> DataFrame:
    """Violation counts of the gold key rules, one row per check.

    Without ``sale_keys``, the fact's own keys are not checked: that takes a
    shuffle of every sale, and a load makes them unique by construction.
    """
    parts = [
        _key_faults(customers_dim, "customer_key"),
        _key_faults(products_dim, "product_key"),
        *([_key_faults(fact, "sale_key")] if sale_keys else []),
        _missing_refs(fact, customers_dim, "customer_key").select(
            F.lit("fact_customer_exists").alias("check"), "violations"),
        _missing_refs(fact, products_dim, "product_key").select(
            F.lit("fact_product_exists").alias("check"), "violations"),
    ]
    return reduce(DataFrame.unionByName, parts)


def key_violations(customers_dim: DataFrame, products_dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Per gold table: rows, distinct natural keys and rows that break a key rule.

    A row breaks a rule if its surrogate key is NULL or also on another row, or
    if it is a sale whose customer or product key is NULL or not in its
    dimension. A row that breaks several rules counts once.
    """
    def own_faults(n):
        return lambda key: F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n")).otherwise(n)

    def dimension(name, df, key, natural):
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        return df.agg(F.count(F.lit(1)).alias("rows"), natural.alias("natural_keys")).select(
            F.lit(name).alias("table_name"), "rows", "natural_keys",
            F.coalesce(per_key.agg(F.sum(own_faults(F.lit(0))(key))).scalar(), F.lit(0)).alias("violations"))

    sales = fact.select("sale_key", "customer_key", "product_key")
    for dim, key in ((customers_dim, "customer_key"), (products_dim, "product_key")):
        absent = sales.select(key).distinct().join(dim.select(key), key, "left_anti").select(
            F.col(key).alias("_key"), F.lit(True).alias(f"_no_{key}"))
        sales = sales.join(absent, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")
    orphan = F.coalesce("_no_customer_key", "_no_product_key").isNotNull()
    per_sale = sales.groupBy("sale_key").agg(F.count(F.lit(1)).alias("_n"), F.count_if(orphan).alias("_orphans"))
    sold = per_sale.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"), F.coalesce(
        F.sum(own_faults(F.col("_orphans"))("sale_key")), F.lit(0)).alias("violations")).select(
        F.lit("fact_sales").alias("table_name"), "rows", F.lit(None).cast("long").alias("natural_keys"), "violations")

    null_number = F.coalesce(F.max(F.col("product_number").isNull().cast("long")), F.lit(0))
    return dimension("dim_customers", customers_dim, "customer_key", F.count_distinct("customer_id")).unionByName(
        dimension("dim_products", products_dim, "product_key", F.count_distinct("product_number") + null_number)
    ).unionByName(sold)


def dim_customer_fanout(dim: DataFrame) -> DataFrame:
    """Customer ids spread over several dimension rows, with the key sales use."""
    return (
        dim.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("dim_rows"),
             F.count_distinct("country").alias("countries"),
             F.max("customer_key").alias("kept_key"))
        .where(F.col("dim_rows") > 1)
    )


def product_number_conflicts(dim: DataFrame) -> DataFrame:
    """Product numbers on several current dimension rows, with the key sales use."""
    return (
        dim.groupBy("product_number")
        .agg(F.count(F.lit(1)).alias("dim_rows"),
             F.count_distinct("category_id").alias("category_ids"),
             F.max("product_key").alias("kept_key"))
        .where(F.col("dim_rows") > 1)
    )
