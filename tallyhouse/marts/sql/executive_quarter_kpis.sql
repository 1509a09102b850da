-- uses: wide_orders
with trade(quarter_start, total_orders, unique_customers, total_revenue, avg_order_value, total_products_sold) as (
    select bought_quarter, count(*), count(distinct customer_id), sum(worth)::double, avg(worth), sum(products)::bigint
    from wide_orders where fulfillable group by all
),
service(quarter_start, avg_review_score, avg_delivery_days, positive_review_pct, cancellation_rate_pct,
        on_time_delivery_pct) as (
    select bought_quarter, avg(score), avg(delivery_days), 100 * count(*) filter (score >= 4) / count(*),
           100 * count(*) filter (not placed) / count(*), 100 * count(*) filter (punctual) / count(*)
    from wide_orders group by all
)
select *, year(quarter_start) || '-Q' || quarter(quarter_start) as quarter_label,
       total_revenue / unique_customers as revenue_per_customer,
       round(100 * (total_revenue / nullif(lag(total_revenue) over timeline, 0) - 1), 10) as revenue_growth_qoq_pct,
       100 * (unique_customers / lag(unique_customers) over timeline - 1) as customer_growth_qoq_pct
from trade join service using (quarter_start)
window timeline as (order by quarter_start)
