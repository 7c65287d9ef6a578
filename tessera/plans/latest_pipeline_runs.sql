-- latest run of each pipeline: execution date descending, NULL first, then larger id
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dag_name
                                            ORDER BY execution_date DESC NULLS FIRST, id DESC) AS rn
               FROM fact_dag_details) x
WHERE rn = 1
