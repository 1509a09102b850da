-- uses: wide_orders
select count(*) as total_orders, count(distinct customer_id) as total_customers, sum(worth)::double as total_revenue,
       avg(worth) as avg_order_value, avg(score) as avg_review_score, 100 * avg(punctual::int) as on_time_pct,
       min(bought_on) as first_order_date, max(bought_on) as last_order_date,
       last_order_date - first_order_date as days_of_data
from wide_orders
where status = 'delivered'
