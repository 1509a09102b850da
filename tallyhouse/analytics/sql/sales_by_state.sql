-- uses: wide_orders
select customer_state as state, count(*) as orders, sum(worth)::double as revenue,
       row_number() over (order by sum(worth) desc, customer_state nulls last) as rank
from wide_orders
where status = 'delivered'
group by customer_state
