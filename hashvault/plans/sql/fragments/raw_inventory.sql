SELECT ps.ps_partkey AS partkey, ps.ps_suppkey AS supplierkey, ps.ps_availqty AS availqty,
       ps.ps_supplycost AS supplycost, ps.ps_comment AS part_supply_comment, s.s_name AS supplier_name,
       s.s_address AS supplier_address, s.s_nationkey AS supplier_nation_key, s.s_phone AS supplier_phone,
       s.s_acctbal AS supplier_acctbal, s.s_comment AS supplier_comment, p.p_name AS part_name,
       p.p_mfgr AS part_mfgr, p.p_brand AS part_brand, p.p_type AS part_type, p.p_size AS part_size,
       p.p_container AS part_container, p.p_retailprice AS part_retailprice, p.p_comment AS part_comment,
       n.n_name AS supplier_nation_name, n.n_comment AS supplier_nation_comment,
       n.n_regionkey AS supplier_region_key, g.r_name AS supplier_region_name,
       g.r_comment AS supplier_region_comment, r.load_date AS load_date
FROM src_partsupp ps
JOIN ({raw_orders}) r ON r.partkey = ps.ps_partkey AND r.supplierkey = ps.ps_suppkey
LEFT JOIN src_supplier s ON s.s_suppkey = ps.ps_suppkey
LEFT JOIN src_part p ON p.p_partkey = ps.ps_partkey
LEFT JOIN src_nation n ON n.n_nationkey = s.s_nationkey
LEFT JOIN src_region g ON g.r_regionkey = n.n_regionkey
