-- hospital-feed against IMS city-feed sales per month, IMS city and brand
WITH map AS (SELECT DISTINCT citycode, ims_citycode FROM dim_geography
             WHERE citycode IS NOT NULL AND ims_citycode IS NOT NULL),
h AS (SELECT f.ym, m.ims_citycode, f.brandcode, sum(f.amount) AS cpa_amount
      FROM fact_cpa f JOIN map m ON f.citycode = m.citycode
      WHERE f.ym IS NOT NULL AND f.brandcode IS NOT NULL GROUP BY f.ym, m.ims_citycode, f.brandcode),
i AS (SELECT ym, citycode AS ims_citycode, brandcode, sum(imscity_amount) AS ims_amount FROM fact_ims_city
      WHERE ym IS NOT NULL AND citycode IS NOT NULL AND brandcode IS NOT NULL GROUP BY ym, citycode, brandcode)
SELECT coalesce(h.ym, i.ym) AS ym, coalesce(h.ims_citycode, i.ims_citycode) AS ims_citycode,
       coalesce(h.brandcode, i.brandcode) AS brandcode, CAST(h.cpa_amount AS DECIMAL(30,4)) AS cpa_amount,
       CAST(i.ims_amount AS DECIMAL(38,16)) AS ims_amount
FROM h FULL OUTER JOIN i ON h.ym = i.ym AND h.ims_citycode = i.ims_citycode AND h.brandcode = i.brandcode
