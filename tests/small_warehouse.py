"""A hand-sized raw data set with known silver, gold and KPI results.

All rows are made up for the tests. They cover a NULL create date winning
the dedup, two open product versions of one number, customers multiplied
by repeated ERP ids, every kind of unkeyed sales line, a NULL customer
name, an undated sale and tied totals. Tests use as_of 2025-01-01.
"""

from __future__ import annotations

import datetime as dt
import os

from starhouse.sources.schemas import BRONZE

D = dt.date
AS_OF = D(2025, 1, 1)

RAW = {
    "crm_cust_info": [
        (1, "AW1", "Ana", "Old", "S", "F", D(2023, 1, 1)),
        (1, "AW1", " Ana ", "Ruiz", "m", "F", D(2024, 1, 1)),
        (2, "AW2", "Bo", "Dated", "M", "M", D(2024, 1, 1)),
        (2, "AW2", "Bo", "Lind", "S", None, None),
        (3, "AW3", "Cy", None, "X", "Male", D(2024, 3, 1)),
        (4, "AW4", "Di", "Wu", "S", "F", D(2024, 4, 1)),
        (None, "AW9", "No", "Id", "S", "F", D(2024, 1, 1)),
    ],
    "erp_cust_az12": [
        ("NASAW1", D(1980, 5, 5), "M"),
        ("AW2", D(2999, 1, 1), " male "),
        ("AW4", D(1990, 1, 1), "F"),
    ],
    "erp_loc_a101": [("AW-1", "DE"), ("AW-2", "US"), ("A-W-2", "France"), ("AW-4", "")],
    "crm_prd_info": [
        (10, "BI-RB-R1", "Racer v1", 50, "R", D(2022, 1, 1)),
        (11, "BI-RB-R1", "Racer", 60, "r ", D(2023, 7, 1)),
        (20, "AC-HE-H1", "Helmet", None, "S", D(2022, 1, 1)),
        (30, "ZZ-ZZ-X1", "Widget A", 5, None, D(2021, 1, 1)),
        (31, "ZZ-ZZ-X1", "Widget B", 6, "T", None),
    ],
    "erp_px_cat_g1v2": [
        ("BI_RB", "Bikes", "Road Bikes", "Yes"),
        ("AC_HE", "Accessories", "", None),
    ],
    "crm_sales_details": [
        ("SO1", "R1", 1, 20240105, 20240112, 20240117, 200, 2, 100),
        ("SO1", "H1", 1, 20240105, 20240112, 20240117, 999, 1, 30),
        ("SO2", "R1", 2, 20240310, 20240317, 20240322, None, 1, -100),
        ("SO3", "H1", 3, 20240315, 0, 20240327, 60, 2, None),
        ("SO4", "X1", 3, 20240230, 20240308, 20240313, 30, 3, 10),
        ("SO5", "R1", 99, 20240401, 20240408, 20240413, 100, 1, 100),
        ("SO6", "NOPE", 1, 20240401, 20240408, 20240413, 10, 1, 10),
        ("SO7", "GONE", None, 20240401, 20240408, 20240413, 10, 1, 10),
    ],
}

DIM_CUSTOMERS = [
    (1, 1, "AW1", "Ana", "Ruiz", "Germany", "Married", "Female", D(1980, 5, 5), D(2024, 1, 1)),
    (2, 2, "AW2", "Bo", "Lind", "France", "Single", "Male", None, None),
    (3, 2, "AW2", "Bo", "Lind", "United States", "Single", "Male", None, None),
    (4, 3, "AW3", "Cy", None, "n/a", "n/a", "n/a", None, D(2024, 3, 1)),
    (5, 4, "AW4", "Di", "Wu", "n/a", "Single", "Female", D(1990, 1, 1), D(2024, 4, 1)),
]

DIM_PRODUCTS = [
    (1, 30, "X1", "Widget A", "ZZ_ZZ", "n/a", "n/a", "n/a", 5, "n/a", D(2021, 1, 1)),
    (2, 20, "H1", "Helmet", "AC_HE", "Accessories", "n/a", "n/a", 0, "Other Sales",
     D(2022, 1, 1)),
    (3, 11, "R1", "Racer", "BI_RB", "Bikes", "Road Bikes", "Yes", 60, "Road", D(2023, 7, 1)),
    (4, 31, "X1", "Widget B", "ZZ_ZZ", "n/a", "n/a", "n/a", 6, "Touring", None),
]

FACT = [
    ("SO1", 3, 1, D(2024, 1, 5), D(2024, 1, 12), D(2024, 1, 17), 200, 2, 100),
    ("SO1", 2, 1, D(2024, 1, 5), D(2024, 1, 12), D(2024, 1, 17), 30, 1, 30),
    ("SO2", 3, 3, D(2024, 3, 10), D(2024, 3, 17), D(2024, 3, 22), 100, 1, 100),
    ("SO3", 2, 4, D(2024, 3, 15), None, D(2024, 3, 27), 0, 2, 0),
    ("SO4", 4, 4, None, D(2024, 3, 8), D(2024, 3, 13), 30, 3, 10),
]

KPIS = {
    "kpi_sales_by_category": [("Bikes", 300, 3, 2), ("Accessories", 30, 3, 2),
                              ("n/a", 30, 3, 1)],
    "kpi_sales_by_country": [("Germany", 230), ("United States", 100), ("n/a", 30)],
    "kpi_sales_over_time": [(D(2024, 1, 1), 230, 1), (D(2024, 3, 1), 100, 2)],
    "kpi_top_products": [("Racer", 300, 3), ("Helmet", 30, 3), ("Widget B", 30, 3)],
    "kpi_top_customers": [("Ana Ruiz", "Germany", 230, 1), ("Bo Lind", "United States", 100, 1),
                          (None, "n/a", 30, 2)],
    "kpi_sales_by_gender": [("Female", 230, 1), ("Male", 100, 1), ("n/a", 30, 1)],
    "kpi_sales_by_product_line": [("Road", 300, 3, 100.0), ("Other Sales", 30, 3, 15.0),
                                  ("Touring", 30, 3, 10.0)],
    "kpi_sales_by_marital_status": [("Married", 230, 115.0, 2), ("Single", 100, 100.0, 1),
                                    ("n/a", 30, 15.0, 2)],
    "kpi_summary_totals": [(360, 4, 3, 72.0, 9)],
    "kpi_top_category": [("Bikes", 300)],
    "kpi_top_country": [("Germany", 230)],
    "kpi_top5_categories": [("Bikes", 300), ("Accessories", 30), ("n/a", 30)],
    "kpi_top5_countries": [("Germany", 230), ("United States", 100), ("n/a", 30)],
    "kpi_monthly_revenue": [(D(2024, 1, 1), 230), (D(2024, 3, 1), 100)],
}


def write_raw(spark, folder: str, rows: dict | None = None) -> str:
    """Store the raw tables as ``<folder>/<table>.parquet``; return the folder."""
    for table, schema in BRONZE.items():
        data = (rows or RAW)[table]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{table}.parquet"))
    return folder
