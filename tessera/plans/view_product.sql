-- brands occurring in the IMS city feed
SELECT DISTINCT brandcode, branddesc FROM dim_brand
WHERE brandcode IN (SELECT brandcode FROM fact_ims_city WHERE brandcode IS NOT NULL)
