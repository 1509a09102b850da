-- uses: daily_sales_rows
select order_date, customer_state, customer_city, product_category, product_tier,
       count(distinct order_id) as total_orders, count(distinct customer_id) as unique_customers,
       sum(worth)::double as total_revenue, avg(worth) as avg_order_value,
       min(worth)::double as min_order_value, max(worth)::double as max_order_value,
       sum(paid)::double as total_payments, avg(score) as avg_review_score,
       total_revenue / total_orders as revenue_per_order
from daily_sales_rows
group by all
