"""The drug-sales reporting mart.

Layers:

* silver / gold city sales: recent IMS city facts enriched with the brand
  description are upserted into silver by the five-part merge key; gold totals
  amount and quantity by month and city.
* reporting line: territory assignments -> district representatives (consistency
  filter) -> regional coverage from the manager rules -> five-level line per
  hospital and brand.
* link tables: the IMS link pairs each month and IMS city with every product
  attribute combination of that month; the market link bridges hospital sales to
  markets, IMS cities and the sales hierarchy with a city-level fallback.

Month scaffolds are products by definition (every month with every city). They are
built as "attribute rows of a month" paired with a small, size-checked city list, so
the large side is never shuffled by month: a month key would give at most one task
per month, whatever the cluster size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.maintenance import upsert
from tessera.operators.relational import (consistent_groups, join_on, lookup_fallback, materialize, pair_with_all,
                                          union_distinct, with_sentinel)

MERGE_KEY = ("ym", "citycode", "brandcode", "defined_mkt", "product")

CITY_FACT_COLUMNS = ("ym", "citycode", "brandcode", "corp", "product", "molecule", "imscity_amount",
                     "imscity_qty", "defined_mkt", "focuscompegrp", "manufactory", "flag_aspen", "package",
                     "pack_size", "nfci_code", "nfci_description")
SILVER_COLUMNS = CITY_FACT_COLUMNS + ("branddesc",)

# product attributes that, with month, market and brand, identify an IMS product pack
DETAIL_COLUMNS = ("product", "flag_aspen", "focuscompegrp", "molecule", "corp", "manufactory", "package",
                  "pack_size", "nfci_code", "nfci_description")

NO_IMS_CITY = "NoIMSCity"

HIERARCHY_COLUMNS = ("rsm_code", "rsm", "rsd_code", "rsd", "region", "dsm_code", "dsm", "mr_code", "mr", "team")

REPORT_LINE_COLUMNS = ("insid", "brandcode", "citycode", "provincecode", "mr", "mr_code", "dsm", "dsm_code",
                       "team", "rsm_code", "rsm", "region", "rsd_code", "rsd", "nsd_code", "nsd")

# brands reported under the ANA business unit; every other brand is THR
ANA_BRANDS = ("B002", "B004")


# ---------------------------------------------------------------- silver and gold

def sum_to_key(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Collapses rows to one per key (NULL keys grouping together): measures are sums of
    non-NULL values, every other column its maximum. Makes a feed mergeable by key."""
    others = [c for c in df.columns if c not in keys and c not in measures]
    aggs = [F.sum(m).alias(m) for m in measures] + [F.max(c).alias(c) for c in others]
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)


def city_sales_source(city_facts: DataFrame, brand: DataFrame, after_ym: str) -> DataFrame:
    """Recent city facts (``ym > after_ym`` as text) with the brand description: an inner
    join on the exact brand code, one row per match."""
    recent = city_facts.where(F.col("ym") > F.lit(after_ym)).select(*CITY_FACT_COLUMNS)
    b = brand.select("brandcode", "branddesc")
    return recent.join(b, "brandcode", "inner").select(*SILVER_COLUMNS)


def silver_city_sales(target: DataFrame, city_facts: DataFrame, brand: DataFrame, after_ym: str = "202302") -> DataFrame:
    """Upserts recent city facts, enriched with the brand description, into the silver
    table by ``(ym, citycode, brandcode, defined_mkt, product)``.

    The month is part of the key and every source row is after ``after_ym``, so silver
    rows of earlier (or NULL) months cannot match: only the recent slice takes part in
    the join, and the history passes through untouched. The join's cost follows the
    increment, not the size of the silver table.
    """
    source = city_sales_source(city_facts, brand, after_ym)
    silver = target.select(*SILVER_COLUMNS)
    recent = F.coalesce(F.col("ym") > F.lit(after_ym), F.lit(False))
    return upsert(silver.where(recent), source, MERGE_KEY).unionByName(silver.where(~recent))


def gold_city_sales(silver: DataFrame) -> DataFrame:
    """Amount and quantity by month and city (NULL forms its own group); partial sums are
    computed before the shuffle."""
    return (silver.groupBy("ym", "citycode")
            .agg(F.sum("imscity_amount").cast("decimal(38,16)").alias("imscity_amount"),
                 F.sum("imscity_qty").cast("decimal(38,16)").alias("imscity_qty")))


# ---------------------------------------------------------------- scaffolds

IMS_LINK_ATTRS = ("brandcode", "corp", "product", "molecule", "defined_mkt", "focuscompegrp", "manufactory",
                  "flag_aspen", "package", "pack_size", "nfci_code", "nfci_description")
HOSPITAL_KEYS = ("ym", "defined_mkt", "brandcode", "citycode", "insid")


class FeedKeys:
    """The distinct key sets of the two sales feeds that the scaffolds and link tables
    read: hospital-feed keys ``(ym, defined_mkt, brandcode, citycode, insid)``, IMS
    product attribute rows ``(ym, *IMS_LINK_ATTRS)`` and IMS city codes.

    Each comes from one column-pruned scan of its fact table, made on first use. With
    ``materialize_keys`` a set is checkpointed to the shared checkpoint folder when first
    used, so the several branches of a link model read the small set instead of scanning
    the facts again, and a set no model asks for is never computed. Products of the
    ``national`` IMS feed, if given, count beside those of the city feed.
    """

    def __init__(self, cpa: DataFrame, city: DataFrame, materialize_keys: bool = False, national: DataFrame | None = None):
        self._cpa, self._city, self._materialize, self._national = cpa, city, materialize_keys, national

    @classmethod
    def of(cls, cpa: DataFrame, city: DataFrame, materialize_keys: bool = False,
           national: DataFrame | None = None) -> FeedKeys:
        return cls(cpa, city, materialize_keys, national)

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self._materialize else df

    @cached_property
    def hospital(self) -> DataFrame:
        return self._keep(self._cpa.select(*HOSPITAL_KEYS).distinct())

    @cached_property
    def ims(self) -> DataFrame:
        feeds = self._city.select("ym", *IMS_LINK_ATTRS)
        if self._national is not None:
            feeds = feeds.unionByName(self._national.select("ym", *IMS_LINK_ATTRS))
        return self._keep(feeds.distinct())

    @cached_property
    def ims_city_codes(self) -> DataFrame:
        return self._keep(self._city.select("citycode").distinct())

    def months(self) -> DataFrame:
        """Distinct ``ym`` of both feeds, as stored (NULL is one value)."""
        return union_distinct(self.hospital.select("ym"), self.ims.select("ym"))

    def cities(self) -> DataFrame:
        """IMS city codes plus the no-city sentinel."""
        return with_sentinel(self.ims_city_codes, "citycode", NO_IMS_CITY)


def observed_months(cpa: DataFrame, city: DataFrame) -> DataFrame:
    """Distinct ``ym`` of the hospital and city feeds, as stored (NULL is one value)."""
    return union_distinct(cpa.select("ym"), city.select("ym"))


def ims_cities(city: DataFrame) -> DataFrame:
    """Distinct city codes of the city feed plus the no-city sentinel."""
    return with_sentinel(city.select("citycode"), "citycode", NO_IMS_CITY)


def month_city_scaffold(cpa: DataFrame, city: DataFrame) -> DataFrame:
    """Every observed month paired with every IMS city and the sentinel."""
    return pair_with_all(observed_months(cpa, city), ims_cities(city)).select("ym", "citycode")


def _rows_per_month(months: DataFrame, matched: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """``months`` left-joined to the distinct ``(ym, *attrs)`` rows ``matched`` on ``ym``
    (NULL matches nothing): a month without rows keeps one row of NULL attributes."""
    matched = matched.where(F.col("ym").isNotNull())
    present = matched.select("ym").distinct()
    missing = months.join(present, months["ym"].eqNullSafe(present["ym"]), "left_anti")
    empty = missing.select("ym", *[F.lit(None).cast(matched.schema[a].dataType).alias(a) for a in attrs])
    return matched.select("ym", *attrs).unionByName(empty)


def ims_month_attributes(keys: FeedKeys) -> DataFrame:
    """Distinct product attribute combinations of each observed month (NULLs for months
    without city-feed rows)."""
    return _rows_per_month(keys.months(), keys.ims, IMS_LINK_ATTRS)


def link_dim_ims(cpa: DataFrame, city: DataFrame, keys: FeedKeys | None = None,
                 national: DataFrame | None = None) -> DataFrame:
    """IMS link: each month and IMS city (plus sentinel) with every product attribute
    combination of that month. Distinct by construction: distinct month attribute rows
    times distinct cities, so the large output is never shuffled. Products that only the
    ``national`` feed reports are linked too when it is given (here or to ``keys``)."""
    keys = keys or FeedKeys.of(cpa, city, materialize_keys=True, national=national)
    out = pair_with_all(ims_month_attributes(keys), keys.cities().withColumnRenamed("citycode", "city_code"))
    return out.select("ym", "city_code", F.col("brandcode").alias("brand_code"), "corp", "product", "molecule",
                      "defined_mkt", "focuscompegrp", "manufactory", "flag_aspen", "package", "pack_size",
                      "nfci_code", "nfci_description")


def hospital_cities(hospital_keys: DataFrame, geo: DataFrame) -> DataFrame:
    """Distinct hospital-feed cities with their IMS city (NULL when none)."""
    cities = hospital_keys.select("citycode").distinct()
    g = geo.where(F.col("ims_citycode").isNotNull()).select("citycode", "ims_citycode").distinct()
    return join_on(cities, g, ["citycode"], how="left", keep=["ims_citycode"]).distinct()


def market_month_keys(keys: FeedKeys) -> DataFrame:
    """Distinct ``(ym, defined_mkt, brandcode)`` of the hospital feed and of the IMS link."""
    link_keys = ims_month_attributes(keys).select("ym", "defined_mkt", "brandcode")
    return union_distinct(keys.hospital.select("ym", "defined_mkt", "brandcode"), link_keys)


def market_scaffold(cpa: DataFrame, city: DataFrame, geo: DataFrame, keys: FeedKeys | None = None) -> DataFrame:
    """Each month with each hospital-feed city and its IMS city, then with the markets and
    brands reported in that month (NULL market and brand when none)."""
    keys = keys or FeedKeys.of(cpa, city, materialize_keys=True)
    per_month = _rows_per_month(keys.months(), market_month_keys(keys), ("defined_mkt", "brandcode"))
    out = pair_with_all(per_month, hospital_cities(keys.hospital, geo))
    return out.select("ym", "citycode", "ims_citycode", "defined_mkt", "brandcode")


# ---------------------------------------------------------------- reporting line

def territory_assignments(territory: DataFrame, org: DataFrame, party: DataFrame) -> DataFrame:
    """Representative and district manager of the month, hospital codes and location for
    each territory row; distinct. ``flag_terr`` is 1 when the org row matched."""
    # the result is deduplicated at the end, so repeated territory rows need no early pass
    t = territory.select("ym", "mr_code", "insid_aspen", "brandcode")
    o = (org.select("ym", "mr_code", "mr", F.col("team_name_cn").alias("team"), "dsm_code", "dsm")
         .distinct().withColumn("_o", F.lit(1)))
    p = party.select("insid_aspen", "insid", "provincecode", "citycode").distinct()
    to = _territory_org(t, o)
    tp = join_on(to, p, ["insid_aspen"], how="left", keep=["insid", "provincecode", "citycode"])
    bu = F.when(F.upper(F.col("brandcode")).isin(*ANA_BRANDS), F.lit("ANA")).otherwise(F.lit("THR"))
    return tp.select("ym", "mr_code", "mr", "team", "dsm_code", "dsm", "insid_aspen", "brandcode", "insid",
                     "provincecode", "citycode", bu.alias("bu"),
                     F.when(F.col("_o").isNotNull(), 1).otherwise(0).cast("int").alias("flag_terr")).distinct()


def _territory_org(t: DataFrame, o: DataFrame) -> DataFrame:
    tt, oo = t.alias("t"), o.alias("o")
    cond = (F.col("t.mr_code") == F.col("o.mr_code")) & (F.col("t.ym") == F.col("o.ym"))
    return tt.join(oo, cond, "left").select(
        F.col("o.ym").alias("ym"), F.col("o.mr_code").alias("mr_code"), F.col("o.mr").alias("mr"),
        F.col("o.team").alias("team"), F.col("o.dsm_code").alias("dsm_code"), F.col("o.dsm").alias("dsm"),
        F.col("t.insid_aspen").alias("insid_aspen"), F.col("t.brandcode").alias("brandcode"), F.col("o._o").alias("_o"))


DISTRICT_KEYS = ("ym", "dsm_code", "dsm", "insid_aspen", "brandcode", "citycode", "provincecode", "insid")


def district_reps(assignments: DataFrame) -> DataFrame:
    """District-level groups with one coverage flag, with the representatives covering
    each district, hospital and brand attached again (insid compared null-safe; the
    seller's hospital code is not compared). Repeated rows are kept."""
    assignments = assignments.where(F.col("flag_terr").isNotNull())  # uncovered sales have no district
    groups = consistent_groups(assignments, DISTRICT_KEYS, "flag_terr").select(*DISTRICT_KEYS)
    reps = assignments.select("ym", "dsm_code", "dsm", "brandcode", "citycode", "provincecode", "insid",
                              "mr_code", "mr", "team")
    out = join_on(groups, reps, ["ym", "dsm_code", "dsm", "brandcode", "citycode", "provincecode"],
                  how="left", null_safe=["insid"], keep=["mr_code", "mr", "team"])
    return out.select(*DISTRICT_KEYS, "mr_code", "mr", "team")


def geography_places(geo: DataFrame) -> DataFrame:
    """Distinct ``(provincecode, city)`` over both the city codes and the IMS city codes."""
    return union_distinct(geo.select("provincecode", F.col("citycode").alias("city")),
                          geo.select("provincecode", F.col("ims_citycode").alias("city")))


def regional_coverage(mapping: DataFrame, geo: DataFrame, territory: DataFrame, org: DataFrame) -> DataFrame:
    """Regional-manager rules expanded to the cities they cover (a rule without a city
    covers every place of its province; city rules add to province rules), with each
    manager's superiors and brands by month."""
    places = geography_places(geo)
    wild = mapping.where(F.col("city_code").isNull())
    b1 = join_on(wild.select("provincecode", "rsm_trtycode", "region", "bu"), places, ["provincecode"],
                 how="left", keep=["city"]).distinct()
    b2 = (mapping.where(F.col("city_code").isNotNull())
          .select("provincecode", "rsm_trtycode", "region", "bu", F.col("city_code").alias("city")).distinct())
    rules = b1.unionByName(b2)
    t, o = territory.alias("t"), org.alias("o")
    managers = (t.join(o, (F.col("t.mr_code") == F.col("o.mr_code")) & (F.col("t.ym") == F.col("o.ym")), "left")
                .select(F.col("o.ym").alias("ym"), F.col("o.rsm_code").alias("rsm_code"), F.col("o.rsm").alias("rsm"),
                        F.col("o.region").alias("region"), F.col("o.rsd_code").alias("rsd_code"),
                        F.col("o.rsd").alias("rsd"), F.col("o.nsd_code").alias("nsd_code"),
                        F.col("o.nsd").alias("nsd"), F.col("t.brandcode").alias("brandcode"))
                .where(F.col("rsm_code").isNotNull())
                .distinct())
    r, m = rules.alias("r"), managers.alias("m")
    out = r.join(m, F.col("r.rsm_trtycode") == F.col("m.rsm_code"), "left")
    return out.select(F.col("r.provincecode").alias("provincecode"), F.col("r.city").alias("citycode"),
                      F.col("r.rsm_trtycode").alias("rsm_trtycode"), F.col("r.bu").alias("bu"),
                      F.col("m.ym").alias("ym"), F.col("m.rsm_code").alias("rsm_code"), F.col("m.rsm").alias("rsm"),
                      F.col("m.region").alias("region"), F.col("m.rsd_code").alias("rsd_code"),
                      F.col("m.rsd").alias("rsd"), F.col("m.nsd_code").alias("nsd_code"),
                      F.col("m.nsd").alias("nsd"), F.col("m.brandcode").alias("brandcode"))


def dim_report_line(districts: DataFrame, coverage: DataFrame) -> DataFrame:
    """Five-level reporting line per hospital and brand: district representatives joined
    to the regional coverage of their place, brand and month. Month and business unit are
    dropped without deduplication, so repeated assignments repeat."""
    d = districts.where(F.col("citycode").isNotNull() & F.col("insid").isNotNull()).alias("d")
    c = coverage.select("provincecode", "citycode", "brandcode", "ym", "rsm_code", "rsm", "region", "rsd_code",
                        "rsd", "nsd_code", "nsd").alias("c")
    cond = ((F.col("d.provincecode") == F.col("c.provincecode")) & (F.col("d.citycode") == F.col("c.citycode"))
            & (F.col("d.brandcode") == F.col("c.brandcode")) & (F.col("d.ym") == F.col("c.ym")))
    out = d.join(c, cond, "left")
    return out.select(*[F.col(f"d.{x}").alias(x) for x in
                        ("insid", "brandcode", "citycode", "provincecode", "mr", "mr_code", "dsm", "dsm_code", "team")],
                      *[F.col(f"c.{x}").alias(x) for x in
                        ("rsm_code", "rsm", "region", "rsd_code", "rsd", "nsd_code", "nsd")])


def report_line_from_sources(territory: DataFrame, org: DataFrame, party: DataFrame, mapping: DataFrame,
                             geo: DataFrame) -> DataFrame:
    """The whole reporting-line chain from the five source tables."""
    assignments = territory_assignments(territory, org, party)
    return dim_report_line(district_reps(assignments), regional_coverage(mapping, geo, territory, org))


def territory_with_facts(territory: DataFrame, org: DataFrame, party: DataFrame, cpa: DataFrame,
                         city: DataFrame, geo: DataFrame) -> DataFrame:
    """Territory assignments extended with rows for sales that no territory covers.

    An uncovered row is a key of the hospital facts ``(brandcode, citycode, provincecode, insid)``
    or of the city facts ``(brandcode, citycode, provincecode)`` (the province comes from the
    geography places) that has a brand and matches no assignment. It keeps these columns; all
    others, ``flag_terr`` included, are NULL.
    """
    a = territory_assignments(territory, org, party)
    places = geography_places(geo).withColumnRenamed("city", "citycode")
    hosp = cpa.where(F.col("brandcode").isNotNull()).select("brandcode", "citycode", "provincecode", "insid").distinct()
    cityf = city.where(F.col("brandcode").isNotNull()).select("brandcode", "citycode").distinct()
    cityf = join_on(cityf, places, ["citycode"], how="left", keep=["provincecode"]).distinct()
    place = ["brandcode", "citycode", "provincecode"]
    uncovered = hosp.join(a, [*place, "insid"], "left_anti").unionByName(
        cityf.join(a, place, "left_anti"), allowMissingColumns=True).distinct()
    return a.unionByName(uncovered, allowMissingColumns=True)


# ---------------------------------------------------------------- market link

def link_dim_main_mkt(cpa: DataFrame, city: DataFrame, party: DataFrame, geo: DataFrame,
                      report_line: DataFrame, keys: FeedKeys | None = None) -> DataFrame:
    """Market link: the market scaffold with the hospital of each sale, its seller code and
    province, and the sales hierarchy from the reporting line of the hospital, falling back
    column by column to the city-level line (months known only). Distinct rows.

    Lookups are reduced to distinct projections before joining; the output is distinct,
    so that cannot change it.
    """
    keys = keys or FeedKeys.of(cpa, city, materialize_keys=True)
    m = market_scaffold(cpa, city, geo, keys)
    sales = keys.hospital
    x = join_on(m, sales, ["ym", "defined_mkt", "brandcode", "citycode"], how="left", keep=["insid"])
    x = join_on(x, party.select("insid", "insid_aspen").distinct(), ["insid"], how="left", keep=["insid_aspen"])
    x = join_on(x, geo.select("citycode", "provincecode").distinct(), ["citycode"], how="left", keep=["provincecode"])
    # x is distinct already: distinct scaffold rows, each joined to distinct lookup rows
    line = materialize(report_line.select("insid", "brandcode", "citycode", "provincecode", *HIERARCHY_COLUMNS).distinct())
    exact = line
    coarse = line.drop("insid")
    out = lookup_fallback(x, exact, coarse, ["insid", "brandcode", "citycode", "provincecode"],
                          ["brandcode", "citycode", "provincecode"], HIERARCHY_COLUMNS,
                          coarse_when=F.col("_a.ym").isNotNull(), rows_distinct=True, materialize_rows=True)
    return out.select("ym", "citycode", "ims_citycode", "defined_mkt", "brandcode", "insid", "insid_aspen",
                      "provincecode", "rsm_code", "rsm", "rsd_code", "rsd", "region", "dsm_code", "dsm", "mr_code",
                      "mr", "team")


def special_product(cpa: DataFrame, product_name: str) -> DataFrame:
    """Hospital sales rows of one product, matched exactly (no case folding, trimming or
    Unicode normalisation)."""
    return cpa.where(F.col("product") == F.lit(product_name))


def special_products(cpa: DataFrame, names: DataFrame) -> DataFrame:
    """Hospital sales rows of every product listed in ``names`` (one column ``product``),
    matched exactly; a distributed semi join, so the list may be long."""
    wanted = names.select("product").where(F.col("product").isNotNull()).distinct()
    return cpa.join(wanted, "product", "left_semi").select(*cpa.columns)
