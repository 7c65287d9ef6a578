-- manager rules expanded to covered places, with superiors and brands by month
WITH places AS (SELECT provincecode, citycode AS city FROM dim_geography
                UNION SELECT provincecode, ims_citycode FROM dim_geography),
b1 AS (SELECT DISTINCT m.provincecode, m.rsm_trtycode, m.region, m.bu, p.city
       FROM mapping_rm_province m LEFT JOIN places p ON m.provincecode = p.provincecode
       WHERE m.city_code IS NULL),
b2 AS (SELECT DISTINCT provincecode, rsm_trtycode, region, bu, city_code AS city
       FROM mapping_rm_province WHERE city_code IS NOT NULL),
rules AS (SELECT * FROM b1 UNION ALL SELECT * FROM b2),
r AS (SELECT DISTINCT o.ym, o.rsm_code, o.rsm, o.region, o.rsd_code, o.rsd, o.nsd_code, o.nsd, t.brandcode
      FROM dim_territory t LEFT JOIN dim_org o ON o.mr_code = t.mr_code AND o.ym = t.ym)
SELECT rules.provincecode, rules.city AS citycode, rules.rsm_trtycode, rules.bu, r.ym, r.rsm_code, r.rsm,
       r.region, r.rsd_code, r.rsd, r.nsd_code, r.nsd, r.brandcode
FROM rules LEFT JOIN r ON rules.rsm_trtycode = r.rsm_code
