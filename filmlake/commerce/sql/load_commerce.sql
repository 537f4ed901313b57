SELECT o_orderkey AS order_id, o_orderdate AS order_date, o_orderdate + INTERVAL 28 DAY AS required_date,
       if(o_orderstatus = 'F', (SELECT max(l_shipdate) FROM lineitem WHERE l_orderkey = o_orderkey), NULL)
           AS shipped_date,
       c_name AS ship_name, n_name AS ship_city
FROM orders
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
