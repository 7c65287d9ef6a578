-- distinct hospital sales without province, with the market-link key and feed flag
SELECT md5(ym || defined_mkt || brandcode || citycode || insid) AS key_cpa, ym,
       defined_mkt AS cpa_defined_mkt, brandcode AS cpa_brandcode, insid, product AS cpa_product,
       focuscompegrp AS cpa_focuscompegrp, molecule AS cpa_molecule, manufactory AS cpa_manufactory,
       flag_aspen AS cpa_flag_aspen, flag_targethp AS cpa_flag_targethp, amount AS cpa_amount, qty AS cpa_qty,
       citycode AS cpa_citycode, drugform AS cpa_drugform, route AS cpa_route, etl_timestamp, '1' AS flag_cpa
FROM (SELECT DISTINCT ym, defined_mkt, brandcode, insid, product, focuscompegrp, molecule, manufactory,
             flag_aspen, flag_targethp, amount, qty, citycode, drugform, route, etl_timestamp FROM fact_cpa) d
