"""Generators: reproducible for any partitioning, and values spread as specified."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from table_rows import rows
from tessera.plans import generate
from tessera.sources.tables import Tables

AS_OF = dt.datetime(2024, 7, 1)


def test_same_seed_same_rows_for_any_partitioning(spark, tables_dir):
    t = Tables(spark, tables_dir)
    months = generate.well_formed_months(t.fact_cpa)
    a = generate.gen_fact_cpa(spark, 3000, months, t.dim_brand, t.dim_party, t.dim_geography, 7, AS_OF)
    b = generate.gen_fact_cpa(spark, 3000, months.repartition(5), t.dim_brand.repartition(3),
                              t.dim_party.repartition(11), t.dim_geography.coalesce(1), 7, AS_OF)
    assert rows(a) == rows(b)
    c = generate.gen_fact_cpa(spark, 3000, months, t.dim_brand, t.dim_party, t.dim_geography, 8, AS_OF)
    assert rows(a) != rows(c)


def test_business_units_are_skewed_as_specified(spark, tables_dir):
    t = Tables(spark, tables_dir)
    n = 30_000
    out = generate.gen_region_mapping(spark, n, t.dim_geography, t.dim_org, 42)
    counts = dict(rows(out.groupBy("bu").count()))
    assert len(counts) == 11
    for label, c in counts.items():
        expected = n * (5 if label == "BU_OTHER" else 1) / 15
        assert abs(c - expected) <= 0.1 * expected, (label, c)


def test_fact_columns_follow_the_row_number(spark, tables_dir):
    t = Tables(spark, tables_dir)
    out = generate.gen_fact_national(spark, 10, generate.well_formed_months(t.fact_cpa), t.dim_brand, 1, AS_OF)
    r = out.where(F.col("product") == "prod_4").first()
    assert (r["molecule"], r["manufactory"], r["flag_aspen"], r["nfci_description"]) == ("mol_4", "manu_2", "Y",
                                                                                          "desc_4")
    assert 1000 <= r["imschpa_amount"] <= 1999 and 100 <= r["imschpa_qty"] <= 199
    staging = generate.gen_staging(spark, 50, generate.well_formed_months(t.fact_cpa), t.dim_geography, 1)
    low, high = rows(staging.select(F.min("quater"), F.max("quater")))[0]
    assert 1 <= low <= high <= 4
