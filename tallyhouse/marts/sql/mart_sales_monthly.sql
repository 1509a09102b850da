-- uses: mart_sales_daily, sales_daily_service
with days as (
    select * from mart_sales_daily union all by name select * exclude (total_orders) from sales_daily_service
),
months as (
    select date_trunc('month', order_date)::date as month_date, customer_state, product_category, product_tier,
           sum(columns('_(orders|customers|deliveries|reviews|mismatches|issues)$'))::bigint,
           sum(columns('^total_(revenue|payments)$')::decimal(28, 2))::double,
           avg(columns('^avg_')), min(columns('^min_')), max(columns('^max_'))
    from days
    group by all
)
select *,
       total_revenue / total_orders as revenue_per_order,
       total_revenue / unique_customers as revenue_per_customer,
       total_orders / day(last_day(month_date)) as avg_daily_orders,
       total_revenue / day(last_day(month_date)) as avg_daily_revenue,
       100 * delivered_orders / total_orders as delivery_rate_pct,
       100 * on_time_deliveries / nullif(delivered_orders, 0) as on_time_rate_pct,
       100 * positive_reviews / total_orders as positive_review_rate_pct,
       100 * (total_revenue / nullif(lag(total_revenue) over series, 0) - 1) as mom_revenue_growth_pct,
       100 * (total_orders / lag(total_orders) over series - 1) as mom_order_growth_pct,
       100 * (total_revenue / nullif(lag(total_revenue, 12) over series, 0) - 1) as yoy_revenue_growth_pct
from months
window series as (partition by customer_state, product_category order by month_date, product_tier nulls first)
