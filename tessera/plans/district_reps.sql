-- district groups with one coverage flag, representatives attached again (insid null-safe)
WITH a AS ({{territory_assignments}}),
g AS (SELECT ym, dsm_code, dsm, insid_aspen, brandcode, citycode, provincecode, insid
      FROM a GROUP BY ym, dsm_code, dsm, insid_aspen, brandcode, citycode, provincecode, insid
      HAVING count(DISTINCT flag_terr) = 1)
SELECT g.ym, g.dsm_code, g.dsm, g.insid_aspen, g.brandcode, g.citycode, g.provincecode, g.insid,
       a.mr_code, a.mr, a.team
FROM g LEFT JOIN a
  ON g.ym = a.ym AND g.dsm_code = a.dsm_code AND g.dsm = a.dsm AND g.brandcode = a.brandcode
 AND g.citycode = a.citycode AND g.provincecode = a.provincecode AND g.insid IS NOT DISTINCT FROM a.insid
