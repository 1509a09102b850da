-- uses: wide_orders
select row_number() over (order by count(distinct customer_id) desc, customer_state nulls last) as rank,
       customer_state, count(distinct customer_id) as customers, count(*) / customers as avg_orders_per_customer
from wide_orders
group by customer_state
qualify rank <= 15
