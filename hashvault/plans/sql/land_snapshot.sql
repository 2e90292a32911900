SELECT p_partkey, p_name, p_mfgr, p_brand, p_type, p_size, p_container, p_retailprice, p_comment,
       DATE '1999-01-01' AS load_date
FROM src_part
QUALIFY row_number() OVER (PARTITION BY p_partkey ORDER BY load_date DESC, p_name NULLS LAST, p_mfgr NULLS LAST,
    p_brand NULLS LAST, p_type NULLS LAST, p_size NULLS LAST, p_container NULLS LAST, p_retailprice NULLS LAST,
    p_comment NULLS LAST) = 1
