SELECT l_orderkey AS order_id, l_linenumber::INTEGER AS line_no, l_partkey AS part_id, l_discount AS discount,
    l_shipdate::DATE AS ship_date, o_orderdate::DATE AS order_date,
    CASE WHEN ship_date >= order_date THEN '' ELSE 'shipped_after_order' END AS _dq_warnings
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
WHERE l_linenumber IS NOT NULL AND l_discount >= 0 AND l_discount < 0.1
QUALIFY row_number() OVER (
    PARTITION BY order_id, line_no
    ORDER BY ship_date DESC NULLS LAST, part_id DESC NULLS LAST, discount DESC NULLS LAST) = 1
