"""Properties of the mart on the shared test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from table_rows import rows
from tessera.plans import mart
from tessera.sources.tables import Tables


def test_gold_totals_equal_silver_totals(spark, tables_dir):
    t = Tables(spark, tables_dir)
    feed = mart.sum_to_key(t.fact_ims_city.select(*mart.CITY_FACT_COLUMNS), mart.MERGE_KEY,
                           ("imscity_amount", "imscity_qty"))
    empty = spark.createDataFrame([], mart.city_sales_source(feed, t.dim_brand, "").schema)
    silver = mart.silver_city_sales(empty, feed, t.dim_brand, "202312")
    gold = mart.gold_city_sales(silver)
    totals = [F.sum("imscity_amount"), F.sum("imscity_qty")]
    assert rows(gold.agg(*totals)) == rows(silver.agg(*totals))
    assert gold.count() == silver.select("ym", "citycode").distinct().count()


def test_report_line_is_the_same_from_assignments_with_uncovered_sales(spark, tables_dir):
    t = Tables(spark, tables_dir)
    coverage = mart.regional_coverage(t.mapping_rm_province, t.dim_geography, t.dim_territory, t.dim_org)
    plain = mart.dim_report_line(mart.district_reps(mart.territory_assignments(t.dim_territory, t.dim_org,
                                                                               t.dim_party)), coverage)
    extended = mart.territory_with_facts(t.dim_territory, t.dim_org, t.dim_party, t.fact_cpa, t.fact_ims_city,
                                         t.dim_geography)
    from_extended = mart.dim_report_line(mart.district_reps(extended), coverage)
    assert plain.exceptAll(from_extended).count() == 0 and from_extended.exceptAll(plain).count() == 0
    assert plain.count() > 0
