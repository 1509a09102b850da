-- uses: wide_orders
select customer_id, min(bought_on) as first_order_date, max(bought_on) as last_order_date,
       date '2018-10-17' - first_order_date as customer_lifetime_days,
       date '2018-10-17' - last_order_date as days_since_last_order,
       count(*) as total_orders, total_orders / nullif(customer_lifetime_days / 30, 0) as avg_orders_per_month,
       sum(worth)::double as total_revenue, avg(worth) as avg_order_value,
       count(*) filter (lately) as orders_last_90_days, count(*) filter (formerly) as orders_previous_90_days,
       sum(worth * lately::int)::double as revenue_last_90_days,
       sum(worth * formerly::int)::double as revenue_previous_90_days,
       avg(score) as avg_review_score, count(*) filter (score <= 2) as negative_reviews,
       100 * count(*) filter (overdue) / total_orders as late_delivery_rate_pct,
       100 * count(*) filter (not placed) / total_orders as cancellation_rate_pct
from (
    select *, bought_on >= '2018-07-19' as lately, bought_on between '2018-04-20' and '2018-07-18' as formerly
    from wide_orders
    where bought_on notnull
)
group by customer_id
