-- uses: wide_orders
select status as order_status, count(*) as orders, 100 * count(*) / (select count(*) from wide_orders) as percentage
from wide_orders
group by status
