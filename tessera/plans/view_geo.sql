-- places used by either feed; unknown codes keep NULL attributes
SELECT g.citycode, g.city, g.citytier, g.provincecode, g.province, c.citycode AS ims_citycode, g.ims_city
FROM (SELECT DISTINCT citycode FROM fact_ims_city) c LEFT JOIN dim_geography g ON g.ims_citycode = c.citycode
UNION
SELECT c.citycode, g.city, g.citytier, g.provincecode, g.province, g.ims_citycode, g.ims_city
FROM (SELECT DISTINCT citycode FROM fact_cpa) c LEFT JOIN dim_geography g ON g.citycode = c.citycode
