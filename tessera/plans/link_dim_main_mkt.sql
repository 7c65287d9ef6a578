-- market link: hospital, seller code, province and hierarchy with a per-column city-level fallback
WITH m AS ({{market_scaffold}}),
l AS (SELECT DISTINCT insid, brandcode, citycode, provincecode, mr, mr_code, dsm, dsm_code, team, rsm_code,
             rsm, region, rsd_code, rsd FROM ({{dim_report_line}}) rl),
c AS (SELECT DISTINCT brandcode, citycode, provincecode, mr, mr_code, dsm, dsm_code, team, rsm_code, rsm,
             region, rsd_code, rsd FROM l),
f AS (SELECT DISTINCT ym, defined_mkt, brandcode, citycode, insid FROM fact_cpa)
SELECT DISTINCT m.ym, m.citycode, m.ims_citycode, m.defined_mkt, m.brandcode, f.insid, p.insid_aspen,
       g.provincecode,
       coalesce(e.rsm_code, c.rsm_code) AS rsm_code, coalesce(e.rsm, c.rsm) AS rsm,
       coalesce(e.rsd_code, c.rsd_code) AS rsd_code, coalesce(e.rsd, c.rsd) AS rsd,
       coalesce(e.region, c.region) AS region, coalesce(e.dsm_code, c.dsm_code) AS dsm_code,
       coalesce(e.dsm, c.dsm) AS dsm, coalesce(e.mr_code, c.mr_code) AS mr_code,
       coalesce(e.mr, c.mr) AS mr, coalesce(e.team, c.team) AS team
FROM m
LEFT JOIN f ON f.ym = m.ym AND f.defined_mkt = m.defined_mkt AND f.brandcode = m.brandcode
           AND f.citycode = m.citycode
LEFT JOIN dim_party p ON p.insid = f.insid
LEFT JOIN dim_geography g ON g.citycode = m.citycode
LEFT JOIN l e ON e.insid = f.insid AND e.brandcode = m.brandcode AND e.citycode = m.citycode
             AND e.provincecode = g.provincecode
LEFT JOIN c ON c.brandcode = m.brandcode AND c.citycode = m.citycode AND c.provincecode = g.provincecode
           AND m.ym IS NOT NULL
