-- uses: wide_orders, stg_customers
with cities as (
    select customer_state, customer_city, total_customers,
           count(distinct customer_id) filter (account_orders >= 3) as loyal_customers,
           count(distinct customer_id) filter (account_orders = 2) as repeat_customers,
           count(distinct customer_id) filter (account_orders = 1) as one_time_customers,
           count(*) as total_orders, sum(worth) as takings, avg(worth) as avg_order_value,
           avg(score) as avg_review_score, avg(delivery_days) as avg_delivery_days,
           100 * count(*) filter (score >= 4) / total_orders as positive_review_pct,
           100 * count(*) filter (not placed) / total_orders as cancellation_rate_pct,
           100 * count(*) filter (punctual) / total_orders as on_time_delivery_pct,
           100 * count(*) filter (overdue) / total_orders as late_delivery_pct
    from wide_orders
    natural join (select customer_state, customer_city, count(*) as total_customers from stg_customers group by all)
    group by all
)
select * exclude (takings), takings::double as total_revenue,
       100 * takings / nullif(sum(takings) over (), 0) as revenue_share_pct,
       100 * total_orders / sum(total_orders) over () as order_share_pct,
       100 * total_customers / sum(total_customers) over () as customer_share_pct,
       100 * takings / nullif(sum(takings) over (partition by customer_state), 0) as city_share_of_state_revenue_pct,
       100 * (loyal_customers + repeat_customers) / total_customers as retention_rate_pct,
       takings / total_customers as revenue_per_customer,
       total_orders / total_customers as orders_per_customer
from cities
