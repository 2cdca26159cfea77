"""The warehouse model restated in plain SQL, one statement per query.

These statements run over the six raw tables registered as views under
their own names, in any SQL engine with window functions (the tests use
DuckDB). They are an independent statement of what each DataFrame plan in
this package returns and are used only to check those plans. Sums are cast
to BIGINT, months to DATE, and NULL placement is spelled out in every
ORDER BY. The as-of date is ``current_date``. Columns holding the load time
or the fact's row key are left out, as their values are not fixed.
"""

from __future__ import annotations

from ..functions.text import WHITESPACE
from ..sources.schemas import BRONZE

_WS = "'" + WHITESPACE + "'"


def _strip(c: str) -> str:
    return f"trim({c}, {_WS})"


def _norm(c: str) -> str:
    return f"upper({_strip(c)})"


def _date(c: str) -> str:
    return (f"CASE WHEN {c} BETWEEN 10000000 AND 99999999 "
            f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")


_MARITAL = "CASE {0} WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END"
_CRM_GENDER = "CASE {0} WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END"
_ERP_GENDER = ("CASE WHEN {0} IN ('F', 'FEMALE') THEN 'Female' "
               "WHEN {0} IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END")
_LINE = ("CASE {0} WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales' "
         "WHEN 'T' THEN 'Touring' ELSE 'n/a' END")
_COUNTRY = ("CASE WHEN {0} IS NULL OR {0} = '' THEN 'n/a' WHEN {0} = 'DE' THEN 'Germany' "
            "WHEN {0} IN ('US', 'USA') THEN 'United States' ELSE {0} END")
_CAT_ID = "CASE WHEN length({0}) >= 5 THEN replace(substr({0}, 1, 5), '-', '_') ELSE {0} END"
_PRODUCT_NUMBER = "CASE WHEN length({0}) > 6 THEN substr({0}, 7) ELSE {0} END"
_NAS = "CASE WHEN starts_with({0}, 'NAS') THEN substr({0}, 4) ELSE {0} END"
_BLANK = "CASE WHEN {0} IS NULL OR {0} = '' THEN 'n/a' ELSE {0} END"
_AMOUNT = "CAST(coalesce({q}, 0) * abs(coalesce({p}, 0)) AS INTEGER)"
_PRICE = ("CAST(CASE WHEN {p} > 0 THEN {p} WHEN coalesce({q}, 0) <> 0 THEN abs(coalesce({p}, 0)) "
          "ELSE 0 END AS INTEGER)")

# ---- column rules --------------------------------------------------------------------

TRIM_NAMES_SQL = f"""
SELECT cst_id, cst_firstname, cst_lastname,
       {_strip('cst_firstname')} AS first_name, {_strip('cst_lastname')} AS last_name
FROM crm_cust_info"""

DECODE_MARITAL_STATUS_SQL = f"""
SELECT cst_id, cst_marital_status,
       {_MARITAL.format(_norm('cst_marital_status'))} AS marital_status
FROM crm_cust_info"""

DECODE_CRM_GENDER_SQL = f"""
SELECT cst_id, cst_gndr, {_CRM_GENDER.format(_norm('cst_gndr'))} AS gender FROM crm_cust_info"""

DECODE_ERP_GENDER_SQL = f"""
SELECT cid, gen, {_ERP_GENDER.format(_norm('gen'))} AS gender FROM erp_cust_az12"""

DECODE_PRODUCT_LINE_SQL = f"""
SELECT prd_id, prd_line, {_LINE.format(_norm('prd_line'))} AS product_line FROM crm_prd_info"""

NORMALIZE_COUNTRY_SQL = f"""
SELECT cid, cntry, {_COUNTRY.format(_strip('cntry'))} AS country FROM erp_loc_a101"""

STRIP_ID_PREFIX_SQL = f"""
SELECT cid, {_NAS.format('cid')} AS customer_number FROM erp_cust_az12"""

STRIP_ID_DASHES_SQL = """
SELECT cid, replace(cid, '-', '') AS customer_number FROM erp_loc_a101"""

DERIVE_CATEGORY_ID_SQL = f"""
SELECT prd_id, prd_key, {_CAT_ID.format('prd_key')} AS cat_id FROM crm_prd_info"""

DERIVE_PRODUCT_NUMBER_SQL = f"""
SELECT prd_id, prd_key, {_PRODUCT_NUMBER.format('prd_key')} AS product_number FROM crm_prd_info"""

PARSE_INT_DATES_SQL = f"""
SELECT sls_ord_num, sls_order_dt, sls_ship_dt, sls_due_dt,
       {_date('sls_order_dt')} AS order_date, {_date('sls_ship_dt')} AS ship_date,
       {_date('sls_due_dt')} AS due_date
FROM crm_sales_details"""

REPAIR_SALES_AMOUNT_SQL = f"""
SELECT sls_ord_num, sls_sales, sls_quantity, sls_price,
       {_AMOUNT.format(q='sls_quantity', p='sls_price')} AS sales_amount
FROM crm_sales_details"""

REPAIR_UNIT_PRICE_SQL = f"""
SELECT sls_ord_num, sls_quantity, sls_price,
       {_PRICE.format(q='sls_quantity', p='sls_price')} AS price
FROM crm_sales_details"""

NULL_FUTURE_BIRTHDATE_SQL = """
SELECT cid, bdate, CASE WHEN bdate <= current_date THEN bdate END AS birthdate
FROM erp_cust_az12"""

DEFAULT_ZERO_COST_SQL = """
SELECT prd_id, prd_cost, coalesce(prd_cost, 0) AS cost FROM crm_prd_info"""

DEFAULT_BLANK_TEXT_SQL = f"""
SELECT id, {_BLANK.format('cat')} AS category, {_BLANK.format('subcat')} AS subcategory,
       {_BLANK.format('maintenance')} AS maintenance
FROM erp_px_cat_g1v2"""

# ---- the model as a chain of common table expressions ---------------------------------

SILVER_CTES = f"""
silver_customers AS (
  SELECT cst_id, cst_key, {_strip('cst_firstname')} AS cst_firstname,
         {_strip('cst_lastname')} AS cst_lastname,
         {_MARITAL.format(_norm('cst_marital_status'))} AS cst_marital_status,
         {_CRM_GENDER.format(_norm('cst_gndr'))} AS cst_gndr, cst_create_date
  FROM (SELECT *, row_number() OVER (
          PARTITION BY cst_id
          ORDER BY cst_create_date DESC NULLS FIRST, cst_key ASC NULLS LAST,
                   cst_firstname ASC NULLS LAST, cst_lastname ASC NULLS LAST,
                   cst_marital_status ASC NULLS LAST, cst_gndr ASC NULLS LAST) AS rn
        FROM crm_cust_info WHERE cst_id IS NOT NULL) AS ranked
  WHERE rn = 1
),
silver_products AS (
  SELECT prd_id, {_CAT_ID.format('prd_key')} AS cat_id,
         {_PRODUCT_NUMBER.format('prd_key')} AS prd_key, prd_nm,
         coalesce(prd_cost, 0) AS prd_cost, {_LINE.format(_norm('prd_line'))} AS prd_line,
         prd_start_dt,
         CAST(lead(prd_start_dt) OVER (
           PARTITION BY prd_key
           ORDER BY prd_start_dt ASC NULLS LAST, prd_id ASC NULLS LAST, prd_nm ASC NULLS LAST,
                    prd_cost ASC NULLS LAST, prd_line ASC NULLS LAST) - 1 AS DATE) AS prd_end_dt
  FROM crm_prd_info
),
silver_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id, {_date('sls_order_dt')} AS sls_order_dt,
         {_date('sls_ship_dt')} AS sls_ship_dt, {_date('sls_due_dt')} AS sls_due_dt,
         {_AMOUNT.format(q='sls_quantity', p='sls_price')} AS sls_sales, sls_quantity,
         {_PRICE.format(q='sls_quantity', p='sls_price')} AS sls_price
  FROM crm_sales_details
),
silver_demographics AS (
  SELECT {_NAS.format('cid')} AS cid, CASE WHEN bdate <= current_date THEN bdate END AS bdate,
         {_ERP_GENDER.format(_norm('gen'))} AS gen
  FROM erp_cust_az12
),
silver_locations AS (
  SELECT replace(cid, '-', '') AS cid, {_COUNTRY.format(_strip('cntry'))} AS cntry
  FROM erp_loc_a101
),
silver_categories AS (SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2)"""

GOLD_CTES = SILVER_CTES + f""",
dim_customers AS (
  SELECT CAST(row_number() OVER (
           ORDER BY customer_id ASC NULLS LAST, country ASC NULLS LAST, gender ASC NULLS LAST,
                    birthdate ASC NULLS LAST) AS INTEGER) AS customer_key, *
  FROM (SELECT c.cst_id AS customer_id, c.cst_key AS customer_number,
               c.cst_firstname AS first_name, c.cst_lastname AS last_name,
               {_BLANK.format('l.cntry')} AS country, c.cst_marital_status AS marital_status,
               CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr
                    ELSE {_BLANK.format('d.gen')} END AS gender,
               d.bdate AS birthdate, c.cst_create_date AS create_date
        FROM silver_customers c
        LEFT JOIN silver_demographics d ON c.cst_key = d.cid
        LEFT JOIN silver_locations l ON c.cst_key = l.cid) AS rows_
),
dim_products AS (
  SELECT CAST(row_number() OVER (
           ORDER BY start_date ASC NULLS LAST, product_number ASC NULLS LAST,
                    product_id ASC NULLS LAST, category ASC NULLS LAST,
                    subcategory ASC NULLS LAST, maintenance ASC NULLS LAST,
                    product_name ASC NULLS LAST, category_id ASC NULLS LAST,
                    cost ASC NULLS LAST, product_line ASC NULLS LAST) AS INTEGER) AS product_key, *
  FROM (SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
               p.cat_id AS category_id, {_BLANK.format('c.cat')} AS category,
               {_BLANK.format('c.subcat')} AS subcategory,
               {_BLANK.format('c.maintenance')} AS maintenance,
               coalesce(p.prd_cost, 0) AS cost, p.prd_line AS product_line,
               p.prd_start_dt AS start_date
        FROM silver_products p LEFT JOIN silver_categories c ON p.cat_id = c.id
        WHERE p.prd_end_dt IS NULL) AS rows_
),
customer_key_map AS (
  SELECT customer_id, max(customer_key) AS customer_key FROM dim_customers GROUP BY customer_id
),
product_key_map AS (
  SELECT product_number, max(product_key) AS product_key FROM dim_products
  GROUP BY product_number
),
resolved AS (
  SELECT s.*, cm.customer_key, pm.product_key
  FROM silver_sales s
  LEFT JOIN customer_key_map cm ON s.sls_cust_id = cm.customer_id
  LEFT JOIN product_key_map pm ON s.sls_prd_key IS NOT DISTINCT FROM pm.product_number
),
fact_sales AS (
  SELECT sls_ord_num AS order_number, product_key, customer_key, sls_order_dt AS order_date,
         sls_ship_dt AS shipping_date, sls_due_dt AS due_date, sls_sales AS sales_amount,
         sls_quantity AS quantity, sls_price AS price
  FROM resolved WHERE customer_key IS NOT NULL AND product_key IS NOT NULL
),
rejected_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
         sls_sales, sls_quantity, sls_price,
         CASE WHEN customer_key IS NULL THEN 'unknown_customer'
              ELSE 'unknown_product' END AS reason
  FROM resolved WHERE customer_key IS NULL OR product_key IS NULL
),
fp AS (SELECT f.*, p.product_number, p.product_name, p.category, p.subcategory, p.product_line
       FROM fact_sales f JOIN dim_products p USING (product_key)),
fc AS (SELECT f.*, c.customer_id, c.first_name, c.last_name, c.country, c.gender,
              c.marital_status
       FROM fact_sales f JOIN dim_customers c USING (customer_key))"""


def _with(select: str) -> str:
    return "WITH " + GOLD_CTES + "\n" + select


CURRENT_PRODUCT_VERSIONS_SQL = "WITH " + SILVER_CTES + """
SELECT prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt
FROM silver_products WHERE prd_end_dt IS NULL"""

CUSTOMER_KEY_MAP_SQL = _with("SELECT customer_id, customer_key FROM customer_key_map")

PRODUCT_KEY_MAP_SQL = _with("SELECT product_number, product_key FROM product_key_map")

REJECTED_SALES_SQL = _with("SELECT * FROM rejected_sales")

ORPHAN_REPORT_SQL = _with("""
SELECT count(*) AS skipped,
       (SELECT count(*) FROM (SELECT DISTINCT sls_cust_id FROM rejected_sales
                              WHERE reason = 'unknown_customer')) AS missing_customers,
       (SELECT count(*) FROM (SELECT DISTINCT sls_prd_key FROM rejected_sales
                              WHERE reason = 'unknown_product')) AS missing_products
FROM rejected_sales""")

KEY_INTEGRITY_CHECK_SQL = _with("""
SELECT 'customer_key_unique' AS "check",
       coalesce((SELECT CAST(sum(n) AS BIGINT) FROM (SELECT count(*) AS n FROM dim_customers
                 WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1)), 0)
       AS violations
UNION ALL SELECT 'product_key_unique',
       coalesce((SELECT CAST(sum(n) AS BIGINT) FROM (SELECT count(*) AS n FROM dim_products
                 WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1)), 0)
UNION ALL SELECT 'sale_key_unique', 0
UNION ALL SELECT 'customer_key_not_null',
       (SELECT count(*) FROM dim_customers WHERE customer_key IS NULL)
UNION ALL SELECT 'product_key_not_null',
       (SELECT count(*) FROM dim_products WHERE product_key IS NULL)
UNION ALL SELECT 'sale_key_not_null', 0
UNION ALL SELECT 'fact_customer_exists',
       (SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (
          SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key))
UNION ALL SELECT 'fact_product_exists',
       (SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (
          SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key))""")

SALES_STAR_VIEW_SQL = _with("""
SELECT f.order_number, f.order_date, f.shipping_date, f.due_date, f.sales_amount, f.quantity,
       f.price, f.product_key, p.product_number, p.product_name, p.category, p.subcategory,
       p.product_line, f.customer_key, c.customer_id, c.first_name, c.last_name, c.country,
       c.gender, c.marital_status
FROM fact_sales f JOIN dim_products p USING (product_key)
JOIN dim_customers c USING (customer_key)""")

DIM_CUSTOMER_FANOUT_SQL = _with("""
SELECT customer_id, count(*) AS dim_rows, count(DISTINCT country) AS countries,
       max(customer_key) AS kept_key
FROM dim_customers GROUP BY customer_id HAVING count(*) > 1""")

PRODUCT_NUMBER_CONFLICTS_SQL = _with("""
SELECT product_number, count(*) AS dim_rows, count(DISTINCT category_id) AS category_ids,
       max(product_key) AS kept_key
FROM dim_products GROUP BY product_number HAVING count(*) > 1""")

# ---- KPIs ------------------------------------------------------------------------------

KPI_SALES_BY_CATEGORY_SQL = _with("""
SELECT coalesce(category, 'Non catégorisé') AS category,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS nb_transactions
FROM fp GROUP BY category
ORDER BY total_sales DESC NULLS FIRST, 1 ASC NULLS LAST""")

KPI_SALES_BY_COUNTRY_SQL = _with("""
SELECT coalesce(country, 'Inconnu') AS country, total_sales,
       CAST(total_sales AS DOUBLE) * 100.0 / nullif(sum(total_sales) OVER (), 0) AS share_pct
FROM (SELECT country, CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM fc
      GROUP BY country ORDER BY total_sales DESC NULLS FIRST, country ASC NULLS LAST LIMIT 8)
ORDER BY total_sales DESC NULLS FIRST, 1 ASC NULLS LAST""")

KPI_SALES_OVER_TIME_SQL = _with("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT order_number) AS nb_orders
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1""")

KPI_TOP_PRODUCTS_SQL = _with("""
SELECT product_name, total_sales, total_quantity,
       CASE WHEN length(product_name) > 30 THEN substr(product_name, 1, 30) || '...'
            ELSE product_name END AS product_short
FROM (SELECT product_name, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
             CAST(sum(quantity) AS BIGINT) AS total_quantity
      FROM fp GROUP BY product_name
      ORDER BY total_sales DESC NULLS FIRST, product_name ASC NULLS LAST LIMIT 10)
ORDER BY total_sales DESC NULLS FIRST, product_name ASC NULLS LAST""")

KPI_TOP_CUSTOMERS_SQL = _with("""
SELECT first_name || ' ' || last_name AS customer_name, country, total_spent, nb_orders
FROM (SELECT customer_key, first_name, last_name, country,
             CAST(sum(sales_amount) AS BIGINT) AS total_spent,
             count(DISTINCT order_number) AS nb_orders
      FROM fc GROUP BY customer_key, first_name, last_name, country
      ORDER BY total_spent DESC NULLS FIRST, customer_key ASC LIMIT 10)
ORDER BY total_spent DESC NULLS FIRST, customer_key ASC""")

KPI_SALES_BY_GENDER_SQL = _with("""
SELECT gender, total_sales, nb_customers,
       CAST(total_sales AS DOUBLE) * 100.0 / nullif(sum(total_sales) OVER (), 0) AS sales_share_pct,
       CAST(nb_customers AS DOUBLE) * 100.0 / nullif(sum(nb_customers) OVER (), 0)
         AS customers_share_pct
FROM (SELECT gender, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
             count(DISTINCT customer_key) AS nb_customers
      FROM fc GROUP BY gender)
ORDER BY total_sales DESC NULLS FIRST, gender ASC NULLS LAST""")

KPI_SALES_BY_PRODUCT_LINE_SQL = _with("""
SELECT product_line, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(price) AS DOUBLE) / count(price) AS avg_price
FROM fp GROUP BY product_line
ORDER BY total_sales DESC NULLS FIRST, product_line ASC NULLS LAST""")

KPI_SALES_BY_MARITAL_STATUS_SQL = _with("""
SELECT marital_status, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(sales_amount) AS DOUBLE) / count(sales_amount) AS avg_order_value,
       count(*) AS nb_transactions
FROM fc GROUP BY marital_status""")

KPI_SUMMARY_TOTALS_SQL = _with("""
SELECT CAST(sum(sales_amount) AS BIGINT) AS total_revenue,
       count(DISTINCT order_number) AS total_orders,
       count(DISTINCT customer_key) AS total_customers,
       CAST(sum(sales_amount) AS DOUBLE) / nullif(count(sales_amount), 0) AS avg_order_value,
       CAST(sum(quantity) AS BIGINT) AS total_units
FROM fact_sales""")

KPI_TOP_CATEGORY_SQL = _with("""
SELECT category, CAST(sum(sales_amount) AS BIGINT) AS sales FROM fp GROUP BY category
ORDER BY sales DESC NULLS FIRST, category ASC NULLS LAST LIMIT 1""")

KPI_TOP_COUNTRY_SQL = _with("""
SELECT country, CAST(sum(sales_amount) AS BIGINT) AS sales FROM fc GROUP BY country
ORDER BY sales DESC NULLS FIRST, country ASC NULLS LAST LIMIT 1""")

KPI_TOP5_CATEGORIES_SQL = _with("""
SELECT coalesce(category, 'N/A') AS category, sales
FROM (SELECT category, CAST(sum(sales_amount) AS BIGINT) AS sales FROM fp GROUP BY category
      ORDER BY sales DESC NULLS FIRST, category ASC NULLS LAST LIMIT 5)
ORDER BY sales DESC NULLS FIRST, 1 ASC NULLS LAST""")

KPI_TOP5_COUNTRIES_SQL = _with("""
SELECT coalesce(country, 'N/A') AS country, sales,
       CAST(sales AS DOUBLE) * 100.0 / nullif(sum(sales) OVER (), 0) AS share_pct
FROM (SELECT country, CAST(sum(sales_amount) AS BIGINT) AS sales FROM fc GROUP BY country
      ORDER BY sales DESC NULLS FIRST, country ASC NULLS LAST LIMIT 5)
ORDER BY sales DESC NULLS FIRST, 1 ASC NULLS LAST""")

KPI_MONTHLY_REVENUE_SQL = _with("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(sales_amount) AS BIGINT) AS sales
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1""")

# ---- analyses beyond the dashboards ------------------------------------------------------

CUSTOMER_REVENUE_SQL = _with("""
SELECT customer_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT order_number) AS nb_orders, count(*) AS nb_lines,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM fact_sales GROUP BY customer_key""")

PRODUCT_REVENUE_SQL = _with("""
SELECT product_key, product_number, product_name, category,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS nb_lines
FROM fp GROUP BY product_key, product_number, product_name, category""")

MONTHLY_REVENUE_BY_COUNTRY_SQL = _with("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, country,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT order_number) AS nb_orders
FROM fc WHERE order_date IS NOT NULL GROUP BY 1, 2""")

MONTHLY_REVENUE_BY_CATEGORY_SQL = _with("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fp WHERE order_date IS NOT NULL GROUP BY 1, 2""")

TOP_PRODUCTS_PER_CATEGORY_SQL = _with("""
SELECT category, CAST(rank AS INTEGER) AS rank, product_key, product_name, total_sales
FROM (SELECT *, row_number() OVER (PARTITION BY category
                                   ORDER BY total_sales DESC NULLS FIRST, product_key) AS rank
      FROM (SELECT category, product_key, product_name,
                   CAST(sum(sales_amount) AS BIGINT) AS total_sales
            FROM fp GROUP BY category, product_key, product_name))
WHERE rank <= 10""")

TOP_CUSTOMERS_PER_COUNTRY_SQL = _with("""
SELECT country, CAST(rank AS INTEGER) AS rank, customer_key, customer_name, total_spent,
       nb_orders
FROM (SELECT *, row_number() OVER (PARTITION BY country
                                   ORDER BY total_spent DESC NULLS FIRST, customer_key) AS rank
      FROM (SELECT country, customer_key, first_name || ' ' || last_name AS customer_name,
                   CAST(sum(sales_amount) AS BIGINT) AS total_spent,
                   count(DISTINCT order_number) AS nb_orders
            FROM fc GROUP BY country, customer_key, first_name, last_name))
WHERE rank <= 10""")

SALES_BY_SEGMENT_SQL = _with("""
SELECT gender, marital_status, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT customer_key) AS nb_customers, count(*) AS nb_transactions,
       CAST(sum(sales_amount) AS DOUBLE) / count(sales_amount) AS avg_line_amount
FROM fc GROUP BY gender, marital_status""")

CATEGORY_BY_PRODUCT_LINE_SQL = _with("""
SELECT category, product_line, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS nb_transactions
FROM fp GROUP BY category, product_line""")

ORDER_TOTALS_SQL = _with("""
SELECT order_number, count(*) AS nb_lines, CAST(sum(sales_amount) AS BIGINT) AS total_amount,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, min(order_date) AS order_date,
       count(DISTINCT customer_key) AS nb_customers
FROM fact_sales GROUP BY order_number""")

AD_HOC_GOLD_QUERY_SQL = _with("""
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT order_number) AS nb_orders
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1""")

# Silver and gold tables without their load-time column, for tests.
SILVER_CUSTOMERS_SQL = "WITH " + SILVER_CTES + "\nSELECT * FROM silver_customers"
SILVER_PRODUCTS_SQL = "WITH " + SILVER_CTES + "\nSELECT * FROM silver_products"
SILVER_SALES_SQL = "WITH " + SILVER_CTES + "\nSELECT * FROM silver_sales"
SILVER_DEMOGRAPHICS_SQL = "WITH " + SILVER_CTES + "\nSELECT * FROM silver_demographics"
SILVER_LOCATIONS_SQL = "WITH " + SILVER_CTES + "\nSELECT * FROM silver_locations"
SILVER_CATEGORIES_SQL = "WITH " + SILVER_CTES + "\nSELECT * FROM silver_categories"
DIM_CUSTOMERS_SQL = _with("SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = _with("SELECT * FROM dim_products")
FACT_SALES_SQL = _with("SELECT * FROM fact_sales")

CUSTOMER_COHORTS_SQL = _with("""
SELECT cohort_month, order_month, count(*) AS customers,
       CAST(sum(sales) AS BIGINT) AS total_sales,
       CAST(datediff('month', cohort_month, order_month) AS INTEGER) AS months_since
FROM (SELECT customer_key, month AS order_month, sales,
             min(month) OVER (PARTITION BY customer_key) AS cohort_month
      FROM (SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month,
                   sum(sales_amount) AS sales
            FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2))
GROUP BY cohort_month, order_month""")

REPAIRED_SALES_AUDIT_SQL = f"""
WITH flags AS (
  SELECT sls_sales IS DISTINCT FROM {_AMOUNT.format(q='sls_quantity', p='sls_price')}
           AS amount_recomputed,
         sls_price IS NULL OR sls_price <= 0 AS price_derived,
         sls_quantity IS NULL AS quantity_missing,
         sls_order_dt IS NOT NULL AND ({_date('sls_order_dt')}) IS NULL AS order_date_nulled,
         sls_ship_dt IS NOT NULL AND ({_date('sls_ship_dt')}) IS NULL AS ship_date_nulled,
         sls_due_dt IS NOT NULL AND ({_date('sls_due_dt')}) IS NULL AS due_date_nulled
  FROM crm_sales_details),
counts AS (
  SELECT count(*) AS n_all,
         count(*) FILTER (WHERE amount_recomputed) AS amount_recomputed,
         count(*) FILTER (WHERE price_derived) AS price_derived,
         count(*) FILTER (WHERE quantity_missing) AS quantity_missing,
         count(*) FILTER (WHERE order_date_nulled) AS order_date_nulled,
         count(*) FILTER (WHERE ship_date_nulled) AS ship_date_nulled,
         count(*) FILTER (WHERE due_date_nulled) AS due_date_nulled
  FROM flags)
SELECT rule, lines, CAST(lines AS DOUBLE) * 100.0 / nullif(n_all, 0) AS share_pct
FROM counts UNPIVOT (lines FOR rule IN (amount_recomputed, price_derived, quantity_missing,
                                        order_date_nulled, ship_date_nulled, due_date_nulled))"""

PRODUCT_VERSION_HISTORY_SQL = "WITH " + SILVER_CTES + """
SELECT prd_key AS product_number, count(*) AS versions, count(DISTINCT cat_id) AS category_ids,
       min(prd_start_dt) AS first_start, max(prd_start_dt) AS last_start,
       count(*) FILTER (WHERE prd_end_dt IS NULL) AS open_versions,
       count(*) FILTER (WHERE prd_start_dt IS NULL) AS null_starts,
       count(*) FILTER (WHERE prd_end_dt < prd_start_dt) AS inverted_ranges
FROM silver_products GROUP BY prd_key"""

CUSTOMER_PROFILE_CONFLICTS_SQL = "WITH " + SILVER_CTES + """,
d AS (SELECT cid, count(*) AS demographic_rows,
             count(DISTINCT bdate) + max(CASE WHEN bdate IS NULL THEN 1 ELSE 0 END) AS birthdates,
             count(DISTINCT gen) + max(CASE WHEN gen IS NULL THEN 1 ELSE 0 END) AS genders
      FROM silver_demographics GROUP BY cid),
l AS (SELECT cid, count(*) AS location_rows,
             count(DISTINCT cntry) + max(CASE WHEN cntry IS NULL THEN 1 ELSE 0 END) AS countries
      FROM silver_locations GROUP BY cid),
c AS (SELECT DISTINCT cst_key AS customer_number FROM silver_customers)
SELECT customer_number, CAST(coalesce(demographic_rows, 0) AS BIGINT) AS demographic_rows,
       CAST(coalesce(birthdates, 0) AS BIGINT) AS birthdates,
       CAST(coalesce(genders, 0) AS BIGINT) AS genders,
       CAST(coalesce(location_rows, 0) AS BIGINT) AS location_rows,
       CAST(coalesce(countries, 0) AS BIGINT) AS countries
FROM c LEFT JOIN d ON c.customer_number = d.cid LEFT JOIN l ON c.customer_number = l.cid
WHERE coalesce(birthdates, 0) > 1 OR coalesce(genders, 0) > 1 OR coalesce(countries, 0) > 1"""

LATE_SALES_LINES_SQL = f"""
WITH lines AS (
  SELECT parse_filename(filename) AS file_name, file_row_number AS row_index, sls_ord_num,
         sls_prd_key, sls_cust_id, {_date('sls_order_dt')} AS order_date
  FROM read_parquet(getvariable('sales_path'), filename = true, file_row_number = true)),
prior AS (
  SELECT *, max(order_date) OVER (ORDER BY file_name, row_index
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM lines)
SELECT file_name, row_index, sls_ord_num, sls_prd_key, sls_cust_id, order_date,
       latest AS latest_earlier_date, CAST(datediff('day', order_date, latest) AS INTEGER)
       AS days_late
FROM prior WHERE order_date < latest"""

LATE_ARRIVALS_BY_MONTH_SQL = f"""
WITH lines AS (
  SELECT parse_filename(filename) AS file_name, file_row_number AS row_index,
         {_date('sls_order_dt')} AS order_date
  FROM read_parquet(getvariable('sales_path'), filename = true, file_row_number = true)),
prior AS (
  SELECT *, max(order_date) OVER (ORDER BY file_name, row_index
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM lines),
gaps AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, order_date < latest AS late,
         CASE WHEN order_date < latest THEN datediff('day', order_date, latest) END AS gap
  FROM prior WHERE order_date IS NOT NULL)
SELECT month, count(*) AS lines, count(*) FILTER (WHERE late) AS late_lines,
       CAST(max(gap) AS INTEGER) AS max_days_late, avg(gap) AS avg_days_late
FROM gaps GROUP BY month"""

MONTHLY_PROFIT_BY_CATEGORY_SQL = _with("""
SELECT *, total_sales - total_cost AS profit,
       CASE WHEN total_sales <> 0
            THEN 100.0::DOUBLE * (total_sales - total_cost) / total_sales END AS margin_pct
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, p.category,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales,
             CAST(sum(CAST(coalesce(quantity, 0) AS BIGINT) * p.cost) AS BIGINT) AS total_cost
      FROM fact_sales JOIN dim_products p USING (product_key)
      WHERE order_date IS NOT NULL GROUP BY ALL) AS sums""")

LATE_DELIVERIES_BY_MONTH_SQL = _with("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS nb_lines,
       count(*) FILTER (shipping_date IS NOT NULL AND due_date IS NOT NULL) AS nb_checked,
       count(*) FILTER (shipping_date > due_date) AS nb_late,
       100 * avg(CASE WHEN shipping_date > due_date THEN 1 WHEN shipping_date <= due_date THEN 0 END)
         AS late_share_pct,
       avg(shipping_date - due_date) FILTER (shipping_date > due_date) AS avg_days_late,
       avg(shipping_date - order_date) AS avg_days_to_ship
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1""")

PRODUCTS_BOUGHT_TOGETHER_SQL = _with(""",
baskets AS (SELECT DISTINCT order_number, product_key FROM fact_sales WHERE order_number IS NOT NULL),
sold AS (SELECT product_key, product_name, count(*) AS orders
         FROM baskets JOIN dim_products USING (product_key) GROUP BY ALL)
SELECT a.product_key AS product_key_a, b.product_key AS product_key_b,
       a.product_name AS name_a, b.product_name AS name_b, nb_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       CAST(nb_orders AS DOUBLE) * (SELECT count(DISTINCT order_number) FROM baskets)
         / (a.orders * b.orders) AS lift
FROM (SELECT x.product_key AS ka, y.product_key AS kb, count(*) AS nb_orders
      FROM baskets x JOIN baskets y ON x.order_number = y.order_number AND x.product_key < y.product_key
      GROUP BY ALL) AS pairs
JOIN sold a ON a.product_key = ka JOIN sold b ON b.product_key = kb""")

EXACT_AMOUNT_PERCENTILES_SQL = _with(""",
placed AS (SELECT category, sales_amount, row_number() OVER (PARTITION BY category ORDER BY sales_amount) AS place,
                  count(*) OVER (PARTITION BY category) AS n
           FROM fact_sales JOIN dim_products USING (product_key))
SELECT category, count(*) AS nb_lines,
       min(sales_amount) FILTER (place * 100 >= 50 * n) AS p50,
       min(sales_amount) FILTER (place * 100 >= 90 * n) AS p90,
       min(sales_amount) FILTER (place * 100 >= 99 * n) AS p99
FROM placed GROUP BY category""")

SUSPECT_SALES_LINES_SQL = _with(""",
sizes AS (SELECT product_key, abs(CAST(sales_amount AS BIGINT)) AS size FROM fact_sales WHERE sales_amount <> 0),
placed AS (SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY size) AS place,
                  count(*) OVER (PARTITION BY product_key) AS n FROM sizes),
usual AS (SELECT product_key, min(size) AS usual_amount FROM placed WHERE 2 * place >= n GROUP BY product_key)
SELECT order_number, product_key, product_name, customer_key, order_date, quantity, price, sales_amount, usual_amount
FROM fact_sales JOIN usual USING (product_key) JOIN dim_products USING (product_key)
WHERE abs(CAST(sales_amount AS BIGINT)) > 100 * usual_amount""")

PURCHASE_SPELLS_SQL = _with(""",
sales AS (SELECT customer_key, order_date, order_number, sales_amount,
                 order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS pause
          FROM fact_sales WHERE order_date IS NOT NULL),
numbered AS (SELECT *, sum(CASE WHEN pause <= 90 THEN 0 ELSE 1 END) OVER (
               PARTITION BY customer_key ORDER BY order_date RANGE UNBOUNDED PRECEDING) AS spell FROM sales)
SELECT customer_key, CAST(spell AS INTEGER) AS spell, min(order_date) AS start_date, max(order_date) AS end_date,
       count(DISTINCT order_number) AS nb_orders, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(min(order_date) - lag(max(order_date)) OVER (PARTITION BY customer_key ORDER BY spell) AS INTEGER)
         AS pause_days
FROM numbered GROUP BY customer_key, spell""")

CUSTOMER_SURVIVAL_SQL = _with(""",
buyers AS (SELECT customer_key, (max(order_date) - min(order_date)) // 30 AS tenure,
                  (SELECT max(order_date) FROM fact_sales) - max(order_date) > 180 AS gone
           FROM fact_sales WHERE order_date IS NOT NULL GROUP BY customer_key),
tenures AS (SELECT t.tenure, (SELECT count(*) FROM buyers b WHERE b.tenure >= t.tenure) AS nb_at_risk,
                   count(*) FILTER (gone) AS nb_left, count(*) FILTER (NOT gone) AS nb_active
            FROM buyers t GROUP BY t.tenure)
SELECT CAST(tenure AS INTEGER) AS tenure, nb_at_risk, nb_left, nb_active,
       product(1 - nb_left / nb_at_risk) OVER (ORDER BY tenure) AS survival
FROM tenures""")

DAILY_ORDER_BACKLOG_SQL = _with(""",
shipped AS (SELECT * FROM fact_sales WHERE shipping_date > order_date),
days AS (SELECT CAST(unnest(generate_series(min(order_date), max(shipping_date), INTERVAL 1 DAY)) AS DATE) AS day
         FROM shipped)
SELECT day, count(order_date) AS open_lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS open_units,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS open_amount, count(*) FILTER (due_date < day) AS overdue_lines
FROM days LEFT JOIN shipped ON order_date <= day AND day < shipping_date GROUP BY day""")

CUSTOMER_RFM_SCORES_SQL = _with("""
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1) // count(*) OVER ()
               AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY nb_orders) - 1) // count(*) OVER () AS INTEGER)
         AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER () AS INTEGER)
         AS monetary_score
FROM (SELECT customer_key, max(order_date) AS last_order_date,
             count(DISTINCT order_number) AS nb_orders,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales
      FROM fact_sales GROUP BY customer_key) AS buyers""")

CUSTOMER_HISTORY_SQL = f"""
SELECT cst_id AS customer_id, CAST(row_number() OVER of_id AS INTEGER) AS version,
       cst_key AS customer_number, {_strip('cst_firstname')} AS first_name,
       {_strip('cst_lastname')} AS last_name,
       {_MARITAL.format(_norm('cst_marital_status'))} AS marital_status,
       {_CRM_GENDER.format(_norm('cst_gndr'))} AS gender, cst_create_date AS valid_from,
       CAST(lead(cst_create_date) OVER of_id - 1 AS DATE) AS valid_to,
       lead(cst_id) OVER of_id IS NULL AS is_current
FROM (SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL
      QUALIFY row_number() OVER (
        PARTITION BY cst_id, cst_create_date
        ORDER BY cst_key NULLS LAST, cst_firstname NULLS LAST, cst_lastname NULLS LAST,
                 cst_marital_status NULLS LAST, cst_gndr NULLS LAST) = 1) AS versions
WINDOW of_id AS (PARTITION BY cst_id ORDER BY cst_create_date NULLS LAST)"""

HISTORICAL_SALES_PROFIT_SQL = "WITH " + SILVER_CTES + """,
lines AS (SELECT *, row_number() OVER () AS line FROM silver_sales)
SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_cust_id AS customer_id,
       sls_order_dt AS order_date, sls_quantity AS quantity, sls_sales AS sales_amount,
       prd_id AS product_id, prd_nm AS product_name, prd_cost AS unit_cost,
       prd_start_dt AS version_start,
       sls_sales - CAST(coalesce(sls_quantity, 0) AS BIGINT) * prd_cost AS profit
FROM lines LEFT JOIN silver_products p
  ON sls_prd_key IS NOT DISTINCT FROM p.prd_key AND prd_start_dt <= sls_order_dt
 AND (prd_end_dt IS NULL OR prd_end_dt >= sls_order_dt)
QUALIFY row_number() OVER (
  PARTITION BY line ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST,
                             prd_nm DESC NULLS LAST, prd_cost DESC NULLS LAST) = 1"""


def _profile(table: str, column: str, type_name: str) -> str:
    blank, padded = "0", "0"
    if type_name == "string":
        blank = f"count(*) FILTER ({_strip(column)} = '')"
        padded = f"count(*) FILTER ({_strip(column)} NOT IN ('', {column}))"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows,
       count(*) - count({column}) AS nulls, {blank} AS blanks, {padded} AS padded,
       count(DISTINCT {column}) AS distinct_values, CAST(min({column}) AS VARCHAR) AS min_value,
       CAST(max({column}) AS VARCHAR) AS max_value
FROM {table}"""


RAW_DATA_PROFILE_SQL = "\nUNION ALL".join(
    _profile(table, f.name, f.dataType.simpleString())
    for table, schema in BRONZE.items() for f in schema.fields)
