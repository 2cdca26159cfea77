"""Declared schemas of the raw (bronze), silver and gold tables."""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "date": T.DateType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "double": T.DoubleType(),
}


def struct(spec: str) -> T.StructType:
    """Build a nullable ``StructType`` from ``"name type, name type"`` text."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Raw extracts as the source systems deliver them. Ids are bigint; cost,
# quantity, price, amount and the three YYYYMMDD sales dates are int; the
# calendar dates are date; everything else is text.
BRONZE = {
    "crm_cust_info": struct(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_prd_info": struct(
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt date"
    ),
    "crm_sales_details": struct(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_cust_az12": struct("cid string, bdate date, gen string"),
    "erp_loc_a101": struct("cid string, cntry string"),
    "erp_px_cat_g1v2": struct("id string, cat string, subcat string, maintenance string"),
}

# Silver tables keep the raw table names; every stored row carries its load time.
SILVER = {
    "crm_cust_info": struct(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date, "
        "dwh_create_date timestamp"
    ),
    "crm_prd_info": struct(
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
        "prd_line string, prd_start_dt date, prd_end_dt date, dwh_create_date timestamp"
    ),
    "crm_sales_details": struct(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
        "dwh_create_date timestamp"
    ),
    "erp_cust_az12": struct("cid string, bdate date, gen string, dwh_create_date timestamp"),
    "erp_loc_a101": struct("cid string, cntry string, dwh_create_date timestamp"),
    "erp_px_cat_g1v2": struct(
        "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp"
    ),
}

GOLD = {
    "dim_customers": struct(
        "customer_key int, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, marital_status string, gender string, "
        "birthdate date, create_date date, dwh_create_date timestamp"
    ),
    "dim_products": struct(
        "product_key int, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, "
        "cost int, product_line string, start_date date, dwh_create_date timestamp"
    ),
    "fact_sales": struct(
        "sale_key bigint, order_number string, product_key int, customer_key int, "
        "order_date date, shipping_date date, due_date date, sales_amount int, "
        "quantity int, price int, dwh_create_date timestamp"
    ),
    # Sales lines the fact load could not key, stored beside the fact.
    "rejected_sales": struct(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, "
        "sls_price int, reason string, dwh_create_date timestamp"
    ),
}

RAW_TABLES = tuple(BRONZE)


def conform(df, schema: T.StructType):
    """Select and cast ``df`` to ``schema``, failing on a missing column.

    ``DataFrame.to`` would quietly fill a missing nullable column with NULL,
    so names are checked first.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; have {df.columns}")
    return df.to(schema)
