-- each brand's share of its market's IMS city sales per month
WITH b AS (SELECT ym, defined_mkt, brandcode, sum(imscity_amount) AS amount FROM fact_ims_city
           WHERE ym IS NOT NULL AND defined_mkt IS NOT NULL AND brandcode IS NOT NULL AND imscity_amount IS NOT NULL
           GROUP BY ym, defined_mkt, brandcode),
m AS (SELECT ym, defined_mkt, sum(amount) AS market_amount FROM b GROUP BY ym, defined_mkt)
SELECT b.ym, b.defined_mkt, b.brandcode, CAST(b.amount AS DECIMAL(38,16)) AS amount,
       CAST(m.market_amount AS DECIMAL(38,16)) AS market_amount,
       CASE WHEN m.market_amount = 0 THEN NULL
            ELSE CAST(b.amount AS DOUBLE) / CAST(m.market_amount AS DOUBLE) END AS share
FROM b JOIN m ON b.ym = m.ym AND b.defined_mkt = m.defined_mkt
