SELECT l_orderkey, l_linenumber, load_date, CASE WHEN nullif(upper(trim(CAST(l_orderkey AS VARCHAR))), '') IS NULL AND nullif(upper(trim(CAST(l_linenumber AS VARCHAR))), '') IS NULL THEN NULL ELSE md5(coalesce(nullif(upper(trim(CAST(l_orderkey AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(l_linenumber AS VARCHAR))), ''), '^^')) END AS lineitem_pk FROM src_lineitem
