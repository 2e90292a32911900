SELECT c_custkey, CAST(row_number() OVER (ORDER BY md5('42|' || CAST(c_custkey AS VARCHAR)), c_custkey) AS INTEGER) AS pick_rank
FROM (SELECT DISTINCT c_custkey FROM src_customer WHERE c_custkey IS NOT NULL)
QUALIFY pick_rank <= 5
