"""Long cells, clock changes and session settings that must not change results."""

from pyspark.sql import functions as F

from tabforge.functions.csvtext import csv_cells, unquote_cell
from tabforge.plans.staff_reports import staff_preparation
from tabforge.plans.training import fit_model
from tabforge.sources.tables import utc_instants


def test_a_long_quoted_cell_is_one_cell(spark):
    value = 'a,"b" ' * 20_000
    line = '1,"' + value.replace('"', '""') + '",,x'
    cells = spark.createDataFrame([(line,)], "line string").select(F.transform(csv_cells("line"), unquote_cell).alias("cells")).first().cells
    assert cells == ["1", value, None, "x"]


def test_times_are_utc_instants_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            times = spark.sql("select timestamp_ntz'2024-11-03 06:30:00' as t union all select timestamp_ntz'2024-03-10 02:30:00'")
            assert sorted(r[0] for r in utc_instants(times).select(F.unix_micros("t")).collect()) == [1710037800000000, 1730615400000000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_trees_do_not_depend_on_shuffle_partitions(spark, sf0001):
    before, trees = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in (4, 16):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            fitted = fit_model(staff_preparation(spark, sf0001))
            trees.append(fitted.forest.toDebugString.split("\n", 1)[1])
            fitted.release()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert trees[0] == trees[1]
