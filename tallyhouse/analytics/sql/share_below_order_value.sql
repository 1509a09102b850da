-- uses: wide_orders
select count(*) as total_orders, count(*) filter (worth < 200) as orders_below,
       100 * avg((worth < 200)::int) as share_below_pct
from wide_orders
