"""Sales reports over the mart: period comparisons, credit by reporting line, uncovered
sales, feed reconciliation, market shares, hospital counts, access-controlled sales,
coverage history and the check of the hospital feed.

Facts are pre-aggregated to the grain of the join key before they meet a lookup, so a
hospital holding a large share of the sales is reduced map-side instead of being
shuffled row by row into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import hash_key, is_month, shift_month
from tessera.operators.relational import broadcast_if_small, consistent_groups, materialize, pair_with_all


def period_comparison_sales(cpa: DataFrame) -> DataFrame:
    """Brand sales of each calendar month beside the same month last year (LY) and the
    previous month (LM), over the distinct sales rows the hospital view serves. The monthly
    totals are computed once and stored for the three periods."""
    sales = cpa.drop("provincecode").distinct().where(F.col("brandcode").isNotNull())
    monthly = materialize(sales.groupBy("ym", "brandcode").agg(F.sum("amount").alias("amount")))
    this = monthly.where(is_month("ym"))
    ly = monthly.select(F.col("ym").alias("_ly"), F.col("brandcode").alias("_b1"), F.col("amount").alias("amount_ly"))
    lm = monthly.select(F.col("ym").alias("_lm"), F.col("brandcode").alias("_b2"), F.col("amount").alias("amount_lm"))
    out = (this.withColumn("_ly_ym", shift_month("ym", -12)).withColumn("_lm_ym", shift_month("ym", -1))
           .join(ly, (F.col("_ly_ym") == F.col("_ly")) & (F.col("brandcode") == F.col("_b1")), "left")
           .join(lm, (F.col("_lm_ym") == F.col("_lm")) & (F.col("brandcode") == F.col("_b2")), "left"))
    return out.select("ym", "brandcode", F.col("amount").cast("decimal(30,4)").alias("amount_ty"),
                      F.col("amount_ly").cast("decimal(30,4)").alias("amount_ly"),
                      F.col("amount_lm").cast("decimal(30,4)").alias("amount_lm"))


LINE_KEYS = ["insid", "brandcode", "citycode", "provincecode"]


def sales_by_report_line(cpa: DataFrame, report_line: DataFrame) -> DataFrame:
    """Hospital sales credited to each representative covering the hospital, brand and
    place; a sale covered by two representatives counts for both, once each."""
    reps = report_line.where(F.col("mr_code").isNotNull()).select(*LINE_KEYS, "mr_code").distinct()
    grain = cpa.groupBy(*LINE_KEYS).agg(F.sum("amount").alias("_amt"), F.count(F.lit(1)).alias("_n"))
    credited = grain.join(reps, LINE_KEYS, "inner")
    return credited.groupBy("mr_code").agg(F.sum("_amt").cast("decimal(30,4)").alias("amount"),
                                           F.sum("_n").cast("long").alias("rows"))


def uncovered_hospital_sales(cpa: DataFrame, party: DataFrame, territory: DataFrame) -> DataFrame:
    """Hospital sales in months where no territory assigns the hospital and brand to a
    representative, by month and brand (NULL its own group)."""
    cov = (party.select("insid", "insid_aspen").join(territory.select("ym", "insid_aspen", "brandcode"), "insid_aspen")
           .select("insid", "ym", "brandcode").distinct())
    grain = cpa.groupBy("ym", "brandcode", "insid").agg(F.sum("amount").alias("_amt"), F.count(F.lit(1)).alias("_n"))
    g, c = grain.alias("g"), cov.alias("c")
    cond = ((F.col("g.insid") == F.col("c.insid")) & (F.col("g.ym") == F.col("c.ym"))
            & (F.col("g.brandcode") == F.col("c.brandcode")))
    uncovered = g.join(c, cond, "left_anti")
    return uncovered.groupBy("ym", "brandcode").agg(F.sum("_amt").cast("decimal(30,4)").alias("amount"),
                                                     F.sum("_n").cast("long").alias("rows"))


def feed_reconciliation(cpa: DataFrame, city: DataFrame, geo: DataFrame) -> DataFrame:
    """Hospital-feed and IMS city-feed sales side by side per month, IMS city and brand;
    the side without sales is NULL."""
    city_map = (geo.where(F.col("citycode").isNotNull() & F.col("ims_citycode").isNotNull())
                .select("citycode", "ims_citycode").distinct())
    hosp = (cpa.where(F.col("ym").isNotNull() & F.col("brandcode").isNotNull() & F.col("citycode").isNotNull())
            .groupBy("ym", "citycode", "brandcode").agg(F.sum("amount").alias("_amt"))
            .join(city_map, "citycode")
            .groupBy("ym", "ims_citycode", "brandcode")
            .agg(F.sum("_amt").cast("decimal(30,4)").alias("cpa_amount")))
    ims = (city.where(F.col("ym").isNotNull() & F.col("citycode").isNotNull() & F.col("brandcode").isNotNull())
           .groupBy("ym", F.col("citycode").alias("ims_citycode"), "brandcode")
           .agg(F.sum("imscity_amount").cast("decimal(38,16)").alias("ims_amount")))
    return hosp.join(ims, ["ym", "ims_citycode", "brandcode"], "full_outer").select(
        "ym", "ims_citycode", "brandcode", "cpa_amount", "ims_amount")


def market_share_by_month(city: DataFrame) -> DataFrame:
    """Each brand's share of its market's IMS city sales amount per month."""
    rows = city.where(F.col("ym").isNotNull() & F.col("defined_mkt").isNotNull() & F.col("brandcode").isNotNull()
                      & F.col("imscity_amount").isNotNull())
    brand = rows.groupBy("ym", "defined_mkt", "brandcode").agg(F.sum("imscity_amount").alias("amount"))
    market = brand.groupBy("ym", "defined_mkt").agg(F.sum("amount").alias("market_amount"))
    out = brand.join(market, ["ym", "defined_mkt"])
    share = F.when(F.col("market_amount") != 0,
                   F.col("amount").cast("double") / F.col("market_amount").cast("double"))
    return out.select("ym", "defined_mkt", "brandcode", F.col("amount").cast("decimal(38,16)").alias("amount"),
                      F.col("market_amount").cast("decimal(38,16)").alias("market_amount"), share.alias("share"))


def rep_district_consistency(org: DataFrame) -> DataFrame:
    """Representative-months whose org rows name exactly one (non-NULL) district."""
    return consistent_groups(org, ["ym", "mr_code"], "dsm_code", ignore_nulls=True).select(
        "ym", "mr_code", "dsm_code", F.col("rows").cast("long").alias("rows"))


def distinct_hospitals_by_brand(cpa: DataFrame) -> DataFrame:
    """Exact number of distinct hospitals per month and brand, and the row count."""
    return cpa.groupBy("ym", "brandcode").agg(F.count_distinct("insid").alias("hospitals"),
                                               F.count(F.lit(1)).alias("rows"))


def distinct_hospitals_approx(cpa: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Distinct hospitals per month and brand estimated with HyperLogLog++ sketches, which
    merge map-side and need a fixed, small state per group."""
    return cpa.groupBy("ym", "brandcode").agg(
        F.approx_count_distinct("insid", rsd=relative_sd).cast("double").alias("hospitals_est"))


REPORT_KEYS = ["ym", "defined_mkt", "brandcode"]


def secured_sales_report(hospital: DataFrame, city: DataFrame, national: DataFrame, link_market: DataFrame,
                         ims_cities: DataFrame) -> DataFrame:
    """Hospital, IMS city and national sales by month, market and brand that each regional manager's
    access code may see.

    The first four are the report views; ``ims_cities`` lists the codes of the IMS link's cities. A
    code sees the hospital rows of its market-link rows (``key_cpa``), and the city and national rows
    that the IMS link ties to them (``key_ims``). Facts are totalled by key before they meet the
    distinct keys of each code, so a row counts once for a code, however many links lead to it.
    """
    codes = materialize(link_market.select("key_cpa", "key_ims", "rsmcode_access").distinct())

    def seen(totals: DataFrame, key: str) -> DataFrame:
        return totals.join(codes.select(key, "rsmcode_access").where(F.col(key).isNotNull()).distinct(), key)

    hospital = hospital.where("key_cpa is not null").groupBy(
        "key_cpa", "ym", F.col("cpa_defined_mkt").alias("defined_mkt"), F.col("cpa_brandcode").alias("brandcode")).agg(
        F.sum("cpa_amount").alias("hospital_amount"))
    # The IMS link pairs every product of a month with every city, so a fact's own month, market,
    # brand and city give the one key_ims of the link rows that hold its key.
    city = city.where("key_city is not null").groupBy(hash_key(*REPORT_KEYS, "ims_citycode").alias("key_ims"), *REPORT_KEYS).agg(
        F.sum("imscity_amount").alias("city_amount"))
    national = materialize(national.where("key_chpa is not null").groupBy(*REPORT_KEYS).agg(F.sum("imschpa_amount").alias("national_amount")))
    places = pair_with_all(national.select(*REPORT_KEYS), ims_cities.toDF("place")).select(hash_key(*REPORT_KEYS, "place").alias("key_ims"), *REPORT_KEYS)
    nation = seen(places, "key_ims").select(*REPORT_KEYS, "rsmcode_access").distinct().join(broadcast_if_small(national), REPORT_KEYS)

    parts = seen(hospital, "key_cpa").unionByName(seen(city, "key_ims"), allowMissingColumns=True).unionByName(nation, allowMissingColumns=True)
    return parts.groupBy("rsmcode_access", *REPORT_KEYS).agg(
        F.sum("hospital_amount").cast("decimal(30,4)").alias("hospital_amount"), F.sum("city_amount").cast("decimal(38,16)").alias("city_amount"),
        F.sum("national_amount").cast("decimal(30,4)").alias("national_amount"))


def coverage_history(territory: DataFrame) -> DataFrame:
    """Unbroken runs of months in which a representative covered a hospital and brand.

    ``valid_to`` is NULL while the coverage is open, that is, if it holds in the latest month of all.
    Rows with a malformed month or a missing code don't count, and brand codes ignore case.
    """
    keys = ["insid_aspen", "brandcode", "mr_code"]
    months = territory.where(is_month("ym") & (F.length("ym") == 6)).select(
        "insid_aspen", F.upper("brandcode").alias("brandcode"), "mr_code", "ym").dropna().distinct()
    number = F.substring("ym", 1, 4).cast("int") * 12 + F.substring("ym", 5, 2).cast("int")
    # Within a run, the month's number and its place among the group's months grow alike.
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("ym"))
    runs = months.withColumn("run", number - place).groupBy(*keys, "run").agg(
        F.min("ym").alias("valid_from"), F.max("ym").alias("last"), F.count("*").cast("int").alias("months"))
    latest = months.agg(F.max("ym").alias("latest"))
    return runs.join(F.broadcast(latest), F.col("last") == F.col("latest"), "left").select(
        *keys, "valid_from", F.when(F.col("latest").isNull(), F.col("last")).alias("valid_to"), "months")


# Copies of a repeated row that one row stands for while they are written out.
COPIES = 10_000


def check_hospital_sales(cpa: DataFrame, party: DataFrame, brand: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits the hospital feed in two: faulty rows with their ``reasons``, and clean rows.

    Reasons are, in this order: 'month' (malformed), 'hospital' and 'brand' (unknown), 'measure'
    (missing amount or quantity) and 'repeat' (a copy of an equal row). Equal rows are counted, not
    gathered, so any number of copies is checked once; both tables together hold exactly the feed's rows.
    """
    counted = cpa.groupBy(*cpa.columns).agg(F.count("*").alias("copies"))
    for name, known in (("insid", party), ("brandcode", brand)):
        codes = known.select(name, F.lit(True).alias(f"known_{name}")).where(F.col(name).isNotNull()).distinct()
        counted = counted.join(broadcast_if_small(codes), name, "left")
    faults = {"month": ~F.coalesce(is_month("ym") & (F.length("ym") == 6), F.lit(False)), "hospital": F.col("known_insid").isNull(),
              "brand": F.col("known_brandcode").isNull(), "measure": F.col("amount").isNull() | F.col("qty").isNull()}
    reasons = F.array_compact(F.array(*(F.when(fault, F.lit(name)) for name, fault in faults.items())))
    checked = materialize(counted.select(*cpa.columns, "copies", reasons.alias("reasons")))
    first = checked.where(F.size("reasons") > 0).drop("copies")
    more = checked.where("copies > 1").withColumn("reasons", F.array_append("reasons", F.lit("repeat")))
    more = more.withColumn("low", F.explode(F.expr(f"sequence(1L, copies - 1, {COPIES}L)")))
    more = more.withColumn("copy", F.explode(F.expr(f"sequence(low, least(copies - 1, low + {COPIES - 1}))")))
    return first.union(more.select(*first.columns)), checked.where(F.size("reasons") == 0).select(*cpa.columns)
