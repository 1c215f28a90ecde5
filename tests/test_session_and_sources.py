"""Session tuning and source validation."""

import os

import pytest

from shelfscope.session import RECOMMENDED, shuffle_partitions_for, tune
from shelfscope.sources.tables import Extracts, MissingSourceError


def test_tune_keeps_settings_the_cluster_made(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    tune(spark)
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "1m"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == RECOMMENDED["spark.sql.adaptive.skewJoin.enabled"]
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_shuffle_partitions_scale_with_input():
    assert shuffle_partitions_for(10 ** 9) == 200
    assert shuffle_partitions_for(10 * 1024 ** 4) == 40_960
    assert shuffle_partitions_for(100 * 1024 ** 4) == 409_600


def test_validation_names_missing_columns(spark, data_dir, scratch):
    small = os.path.join(data_dir, "sf0.001")
    Extracts(spark, small).validate(["inventory_lines", "site_campus"])
    # a made-up extract lacking the balance column
    spark.read.parquet(f"{small}/inventory_lines.parquet").drop("current_inventory_balance").write.parquet(
        f"{scratch}/inventory_lines.parquet"
    )
    with pytest.raises(MissingSourceError, match="current_inventory_balance"):
        Extracts(spark, scratch).validate(["inventory_lines"])
    with pytest.raises(MissingSourceError, match="label_onhand"):
        Extracts(spark, scratch).validate(["label_onhand"])


def test_command_line_lists_every_job(capsys):
    from shelfscope.__main__ import job_names, main

    main(["list"])
    printed = capsys.readouterr().out.split()
    assert printed == job_names() and "fg_review_scope" in printed and "weekly_review_run" in printed


def test_catalog_tables_give_the_same_lists(spark, data_dir):
    from compare import rows

    from shelfscope.plans import finished_goods as fg
    from shelfscope.sources.tables import CatalogExtracts

    small = os.path.join(data_dir, "sf0.001")
    names = ["inventory_lines", "open_order_lines", "demand_forecast", "exception_report"]
    for name in names:
        spark.read.parquet(f"{small}/{name}.parquet").createOrReplaceTempView(name)
    cat = CatalogExtracts(spark)
    cat.validate(names)
    folder = Extracts(spark, small)
    got = fg.fg_review_scope(*[cat.table(n) for n in names])
    want = fg.fg_review_scope(*[folder.table(n) for n in names])
    assert rows(got.toPandas()) == rows(want.toPandas())
    with pytest.raises(MissingSourceError):
        CatalogExtracts(spark).validate(["no_such_table"])


def test_catalog_table_without_an_optional_column(spark, data_dir):
    from shelfscope.sources.tables import CatalogExtracts

    small = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(f"{small}/demand_forecast.parquet").drop("planner_comment").createOrReplaceTempView("fc_lean")
    spark.read.parquet(f"{small}/demand_forecast.parquet").drop("location_no").createOrReplaceTempView("fc_broken")

    class Named(CatalogExtracts):
        def __init__(self, spark, view):
            super().__init__(spark)
            self.view = view

        def _name(self, name):
            return self.view

    lean = Named(spark, "fc_lean").table("demand_forecast")
    assert "planner_comment" in lean.columns and lean.where("planner_comment IS NOT NULL").count() == 0
    with pytest.raises(MissingSourceError, match="location_no"):
        Named(spark, "fc_broken").table("demand_forecast")
