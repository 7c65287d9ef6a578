-- five-level reporting line per hospital and brand (bag: month and business unit dropped)
WITH d AS ({{district_reps}}), c AS ({{regional_coverage}})
SELECT d.insid, d.brandcode, d.citycode, d.provincecode, d.mr, d.mr_code, d.dsm, d.dsm_code, d.team,
       c.rsm_code, c.rsm, c.region, c.rsd_code, c.rsd, c.nsd_code, c.nsd
FROM d LEFT JOIN c ON d.provincecode = c.provincecode AND d.citycode = c.citycode
                  AND d.brandcode = c.brandcode AND d.ym = c.ym
WHERE d.citycode IS NOT NULL AND d.insid IS NOT NULL
