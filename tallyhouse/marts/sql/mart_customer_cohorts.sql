-- uses: cohort_orders
select cohort_month, customer_state, count(distinct customer_id) as cohort_size, count(*) as total_orders,
       sum(worth)::double as total_revenue, avg(worth) as avg_order_value, avg(score) as avg_review_score,
       count(*) filter (bought_month = cohort_month) as first_month_orders,
       (sum(worth) filter (bought_month = cohort_month))::double as first_month_revenue,
       count(*) filter (account_orders >= 3) as loyal_customers,
       count(*) filter (account_orders = 2) as repeat_customers,
       count(*) filter (account_orders = 1) as one_time_customers,
       total_revenue / cohort_size as customer_ltv,
       total_orders / cohort_size as avg_orders_per_customer,
       first_month_revenue / cohort_size as revenue_per_customer_first_month,
       first_month_orders / cohort_size as orders_per_customer_first_month,
       100 * loyal_customers / cohort_size as loyal_pct,
       100 * repeat_customers / cohort_size as repeat_pct,
       100 * one_time_customers / cohort_size as one_time_pct,
       100 * avg(punctual::int) filter (is_delivered) as on_time_delivery_pct,
       100 * count(*) filter (mood = 'positive') / total_orders as positive_review_pct
from cohort_orders
group by all
