SELECT o_orderkey, 'o_orderstatus:' || coalesce(o_orderstatus, 'null') || ' ' || 'o_orderpriority:' || coalesce(o_orderpriority, 'null') || ' ' AS key_label FROM orders
