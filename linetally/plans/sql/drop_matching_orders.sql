SELECT o_orderkey, o_custkey FROM orders
WHERE NOT (o_orderstatus IS NOT DISTINCT FROM 'F' AND o_orderpriority IS NOT DISTINCT FROM '1-URGENT')
