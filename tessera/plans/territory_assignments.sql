-- territory rows with the month's representative, district manager and the hospital's codes
SELECT DISTINCT o.ym, o.mr_code, o.mr, o.team_name_cn AS team, o.dsm_code, o.dsm,
       t.insid_aspen, t.brandcode, p.insid, p.provincecode, p.citycode,
       CASE WHEN upper(t.brandcode) IN ('B002', 'B004') THEN 'ANA' ELSE 'THR' END AS bu,
       CAST(CASE WHEN o.mr_code IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS flag_terr
FROM dim_territory t
LEFT JOIN dim_org o ON o.mr_code = t.mr_code AND o.ym = t.ym
LEFT JOIN dim_party p ON p.insid_aspen = t.insid_aspen
