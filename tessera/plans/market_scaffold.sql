-- month x hospital city (with IMS city) x the month's markets and brands
WITH months AS (SELECT ym FROM fact_cpa UNION SELECT ym FROM fact_ims_city),
h AS (SELECT DISTINCT c.citycode, g.ims_citycode
      FROM (SELECT DISTINCT citycode FROM fact_cpa) c
      LEFT JOIN dim_geography g ON g.citycode = c.citycode AND g.ims_citycode IS NOT NULL),
l AS ({{link_dim_ims}}),
k AS (SELECT ym, defined_mkt, brandcode FROM fact_cpa UNION SELECT ym, defined_mkt, brand_code FROM l)
SELECT DISTINCT m.ym, h.citycode, h.ims_citycode, k.defined_mkt, k.brandcode
FROM months m CROSS JOIN h LEFT JOIN k ON m.ym = k.ym
