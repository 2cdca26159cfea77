"""The command line runs a full load and reloads a single table."""

from __future__ import annotations

import pytest
import small_warehouse as small
from starhouse.__main__ import main
from starhouse.sources.warehouse import Warehouse


def test_load_then_single_table(spark, tmp_path):
    raw, wh = small.write_raw(spark, str(tmp_path / "raw")), str(tmp_path / "wh")
    assert main(["load", "--raw", raw, "--warehouse", wh, "--as-of", "2025-01-01"]) == 0
    assert Warehouse(spark, wh).read("gold", "fact_sales").count() == len(small.FACT)
    spark.createDataFrame(small.RAW["erp_loc_a101"][:1], "cid string, cntry string").write.mode(
        "overwrite").parquet(f"{raw}/erp_loc_a101.parquet")
    assert main(["table", "erp_loc_a101", "--raw", raw, "--warehouse", wh]) == 0
    assert Warehouse(spark, wh).read("silver", "erp_loc_a101").count() == 1
    with pytest.raises(SystemExit):
        main(["table", "no_such_table", "--raw", raw, "--warehouse", wh])
