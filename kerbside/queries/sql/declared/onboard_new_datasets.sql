WITH customers AS (
    SELECT c_custkey AS key, false AS unknown, coalesce(c_acctbal >= 0, true) AS passes FROM customer
), ordered AS (
    SELECT o_orderkey AS key,
           o_custkey IS NOT NULL AND customers.key IS NULL AS is_unknown, is_unknown AS unknown,
           o_orderdate IS NOT NULL AND NOT is_unknown AS passes
    FROM orders LEFT JOIN customers ON o_custkey = customers.key AND customers.passes
), cleaned AS (
    SELECT * EXCLUDE (l_returnflag, l_linestatus),
           nullif(nullif(nullif(nullif(
               trim(COLUMNS(['l_returnflag', 'l_linestatus']), ' '), ''), 'NA'), 'N/A'), 'NULL')
    FROM lineitem
), judged AS (
    SELECT 'customer' AS dataset_name, key::VARCHAR AS key, unknown, passes FROM customers
    UNION ALL
    SELECT 'orders', key::VARCHAR, unknown, passes FROM ordered
    UNION ALL
    SELECT 'lineitem', cleaned::VARCHAR, ordered.key IS NULL, ordered.key IS NOT NULL
    FROM cleaned LEFT JOIN ordered ON l_orderkey = ordered.key AND passes
)
SELECT dataset_name, count(*) AS bronze_rows, count(*) FILTER (NOT passes) AS rejected_rows,
       count(*) FILTER (unknown) AS unknown_references,
       count(*) FILTER (passes) - count(DISTINCT key) FILTER (passes) AS duplicate_records,
       count(DISTINCT key) FILTER (passes) AS silver_rows
FROM judged
GROUP BY 1
