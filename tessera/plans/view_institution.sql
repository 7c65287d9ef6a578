-- hospitals with sales, without their grade
SELECT insid, insid_aspen, insname, instier, citycode, provincecode, cpaname
FROM dim_party WHERE insid IN (SELECT insid FROM fact_cpa WHERE insid IS NOT NULL)
