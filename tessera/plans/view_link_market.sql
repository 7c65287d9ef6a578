-- market link with hospital and IMS keys and access columns, distinct
SELECT DISTINCT md5(ym || defined_mkt || brandcode || citycode || coalesce(insid, '')) AS key_cpa,
       md5(ym || defined_mkt || brandcode || coalesce(ims_citycode, 'NoIMSCity')) AS key_ims,
       insid, insid_aspen, ym, defined_mkt, brandcode, citycode, rsm_code, dsm_code, mr_code, dsm, rsm, mr, team,
       region, rsd_code, rsd,
       coalesce(upper(brandcode), 'NULL') AS brandcode_access, coalesce(provincecode, 'NULL') AS province_access,
       coalesce(upper(rsm_code), 'NULL') AS rsmcode_access, coalesce(upper(dsm_code), 'NULL') AS dsmcode_access,
       coalesce(upper(rsd_code), 'NULL') AS rsdcode_access
FROM ({{link_dim_main_mkt}}) l
