-- uses: wide_orders, exact_lines
select row_number() over (order by sum(worth) desc, category) as rank, category, count(*) as orders,
       sum(worth)::double as revenue, avg(worth) as avg_order_value
from wide_orders join (select distinct order_id, category from exact_lines) using (order_id)
where status = 'delivered' and category notnull
group by category
qualify rank <= 15
