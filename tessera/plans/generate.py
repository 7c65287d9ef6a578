"""Test-table generators: synthetic facts and mappings drawn from the dimensions.

Row ``i`` runs over ``spark.range(1, n + 1)``, so generation is spread over the cluster.
Every random choice is a hash of (seed, field, i) (:mod:`tessera.operators.sampling`):
the same seed gives the same rows whatever the partitioning. Dimension values are drawn
uniformly over dimension *rows*, with replacement; the numbered dimensions are joined by
the drawn index (broadcast when proven small).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import is_month, ts_literal
from tessera.operators.sampling import pick_label, sample_join, uniform_int

# label lists: only their sizes and distributions matter
MARKETS = tuple(f"MKT_{k:02d}" for k in range(1, 16))
FOCUS_GROUPS = tuple(f"FCG_{c}" for c in "ABCDEF")
DRUG_FORMS = tuple(f"FORM_{k:02d}" for k in range(1, 11))
ROUTES = tuple(f"ROUTE_{k:02d}" for k in range(1, 11))
PACKAGES = tuple(f"PKG_{k}" for k in range(1, 7))
PACK_SIZES = tuple(f"SIZE_{k}" for k in range(1, 6))
REGIONS = ("North", "South", "East", "West")
STAGING_PACKAGES = PACKAGES
# ten business units at 1/15 each and a catch-all at 5/15
BUSINESS_UNITS = tuple(f"BU_{k:02d}" for k in range(1, 11)) + ("BU_OTHER",)
BUSINESS_UNIT_WEIGHTS = (1,) * 10 + (5,)


def well_formed_months(cpa: DataFrame) -> DataFrame:
    """Distinct well-formed ``yyyyMM`` months of the hospital feed."""
    return cpa.select("ym").where(is_month("ym")).distinct()


def _rows(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(1, n + 1).withColumnRenamed("id", "i")


def _dec(c, t: str = "decimal(20,4)"):
    return c.cast(t)


def gen_fact_cpa(spark: SparkSession, n: int, months: DataFrame, brand: DataFrame, party: DataFrame,
                 geo: DataFrame, seed: int, as_of=None) -> DataFrame:
    """Hospital facts: month, brand and hospital drawn independently, city and province
    drawn together from one geography row."""
    rows = _rows(spark, n)
    rows = sample_join(rows, months.select("ym"), seed, "ym")
    rows = sample_join(rows, brand.select("brandcode"), seed, "brandcode")
    rows = sample_join(rows, party.select("insid"), seed, "insid")
    rows = sample_join(rows, geo.select("citycode", "provincecode"), seed, "geography")
    i = F.col("i")
    even = (i % 2) == 0
    return rows.select(
        "ym", pick_label(seed, "defined_mkt", "i", MARKETS).alias("defined_mkt"), "brandcode", "insid",
        F.concat(F.lit("prod_"), i.cast("string")).alias("product"),
        pick_label(seed, "focuscompegrp", "i", FOCUS_GROUPS).alias("focuscompegrp"),
        F.concat(F.lit("mol_"), i.cast("string")).alias("molecule"),
        F.concat(F.lit("manu_"), (i % 3 + 1).cast("string")).alias("manufactory"),
        F.when(even, "Y").otherwise("N").alias("flag_aspen"), F.when(even, "N").otherwise("Y").alias("flag_targethp"),
        _dec(uniform_int(seed, "amount", "i", 1000, 1999)).alias("amount"),
        _dec(uniform_int(seed, "qty", "i", 100, 199)).alias("qty"),
        "citycode", "provincecode",
        pick_label(seed, "drugform", "i", DRUG_FORMS).alias("drugform"),
        pick_label(seed, "route", "i", ROUTES).alias("route"),
        ts_literal(as_of).alias("etl_timestamp"))


def _ims_common(rows: DataFrame, seed: int) -> dict:
    i = F.col("i")
    return {
        "defined_mkt": pick_label(seed, "defined_mkt", "i", MARKETS),
        "product": F.concat(F.lit("prod_"), i.cast("string")),
        "focuscompegrp": pick_label(seed, "focuscompegrp", "i", FOCUS_GROUPS),
        "molecule": F.concat(F.lit("mol_"), i.cast("string")),
        "corp": F.concat(F.lit("corp_"), i.cast("string")),
        "manufactory": F.concat(F.lit("manu_"), (i % 3 + 1).cast("string")),
        "flag_aspen": F.when((i % 2) == 0, "Y").otherwise("N"),
        "package": pick_label(seed, "package", "i", PACKAGES),
        "pack_size": pick_label(seed, "pack_size", "i", PACK_SIZES),
        "nfci_code": F.concat(F.lit("nfci_"), i.cast("string")),
        "nfci_description": F.concat(F.lit("desc_"), i.cast("string")),
    }


def gen_fact_national(spark: SparkSession, n: int, months: DataFrame, brand: DataFrame, seed: int,
                      as_of=None) -> DataFrame:
    """National IMS facts: month and brand drawn from the dimensions."""
    rows = _rows(spark, n)
    rows = sample_join(rows, months.select("ym"), seed, "ym")
    rows = sample_join(rows, brand.select("brandcode"), seed, "brandcode")
    c = _ims_common(rows, seed)
    return rows.select(
        "ym", c["defined_mkt"].alias("defined_mkt"), "brandcode", c["product"].alias("product"),
        c["focuscompegrp"].alias("focuscompegrp"), c["molecule"].alias("molecule"), c["corp"].alias("corp"),
        c["manufactory"].alias("manufactory"), c["flag_aspen"].alias("flag_aspen"),
        _dec(uniform_int(seed, "amount", "i", 1000, 1999)).alias("imschpa_amount"),
        _dec(uniform_int(seed, "qty", "i", 100, 199)).alias("imschpa_qty"),
        c["package"].alias("package"), c["pack_size"].alias("pack_size"), c["nfci_code"].alias("nfci_code"),
        c["nfci_description"].alias("nfci_description"), ts_literal(as_of).alias("etl_timestamp"))


def gen_fact_city(spark: SparkSession, n: int, months: DataFrame, brand: DataFrame, city_pool: DataFrame,
                  seed: int, as_of=None) -> DataFrame:
    """IMS city facts: month, brand and a city drawn from ``city_pool`` (one column
    ``citycode``, one entry per pool row)."""
    rows = _rows(spark, n)
    rows = sample_join(rows, months.select("ym"), seed, "ym")
    rows = sample_join(rows, brand.select("brandcode"), seed, "brandcode")
    rows = sample_join(rows, city_pool.select("citycode"), seed, "citycode")
    c = _ims_common(rows, seed)
    return rows.select(
        "ym", "citycode", "brandcode", c["corp"].alias("corp"), c["product"].alias("product"),
        c["molecule"].alias("molecule"),
        _dec(uniform_int(seed, "amount", "i", 1000, 1999), "decimal(38,16)").alias("imscity_amount"),
        _dec(uniform_int(seed, "qty", "i", 100, 199), "decimal(38,16)").alias("imscity_qty"),
        c["defined_mkt"].alias("defined_mkt"), c["focuscompegrp"].alias("focuscompegrp"),
        c["manufactory"].alias("manufactory"), c["flag_aspen"].alias("flag_aspen"), c["package"].alias("package"),
        c["pack_size"].alias("pack_size"), c["nfci_code"].alias("nfci_code"),
        c["nfci_description"].alias("nfci_description"), ts_literal(as_of).alias("etl_timestamp"))


def gen_region_mapping(spark: SparkSession, n: int, geo: DataFrame, org: DataFrame, seed: int,
                       units: Sequence[str] = BUSINESS_UNITS, weights: Sequence[int] = BUSINESS_UNIT_WEIGHTS) -> DataFrame:
    """Regional-manager rules: a place (one geography row) with a manager (one org row)
    and a skewed business unit."""
    rows = _rows(spark, n)
    rows = sample_join(rows, geo.select("provincecode", "province", "citycode", "city"), seed, "geography")
    rows = sample_join(rows, org.select("rsm_code", "region"), seed, "org")
    return rows.select("provincecode", "province", F.col("citycode").alias("city_code"), "city",
                       F.col("rsm_code").alias("rsm_trtycode"), "region",
                       pick_label(seed, "bu", "i", units, weights).alias("bu"))


def gen_staging(spark: SparkSession, n: int, months: DataFrame, geo: DataFrame, seed: int) -> DataFrame:
    """Raw hospital staging rows with calendar parts, place names and numbered codes."""
    rows = _rows(spark, n)
    rows = sample_join(rows, months.select("ym"), seed, "ym")
    rows = sample_join(rows, geo.select("province", "city"), seed, "geography")
    i = F.col("i")
    month = F.substring("ym", 5, 2).cast("int")

    def code(prefix: str):
        return F.concat(F.lit(prefix), i.cast("string"))

    return rows.select(
        "province", "city", pick_label(seed, "region", "i", REGIONS).alias("region"),
        F.substring("ym", 1, 4).cast("int").alias("year"), ((month - 1) / 3 + 1).cast("int").alias("quater"),
        month.alias("month"), code("hp_").alias("cpa_hp_code"), code("atc_").alias("atccode"),
        code("drug_").alias("drugname"), code("prod_").alias("productname"),
        pick_label(seed, "package", "i", STAGING_PACKAGES).alias("package"), code("spec_").alias("specification"),
        _dec(uniform_int(seed, "units", "i", 10, 19)).alias("units"),
        _dec(uniform_int(seed, "value", "i", 1000, 1999)).alias("value"),
        _dec(uniform_int(seed, "quantity", "i", 100, 199)).alias("quantity"),
        pick_label(seed, "drugform", "i", DRUG_FORMS).alias("drugform"),
        pick_label(seed, "route", "i", ROUTES).alias("route"), code("co_").alias("companyname"),
        i.cast("decimal(20,0)").alias("batchno"))
