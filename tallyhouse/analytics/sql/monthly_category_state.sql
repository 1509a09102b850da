-- uses: wide_orders, exact_lines
select bought_month as month_date, category as product_category, customer_state, count(distinct order_id) as orders,
       sum(worth)::double as revenue, avg(score) as avg_review
from wide_orders join exact_lines using (order_id)
where status = 'delivered' and category notnull
group by all
