-- uses: cohort_orders
with visits as (
    select cohort_month, customer_state, bought_month as activity_month, customer_id,
           count(*) as n, sum(worth) as spent, avg(score) as stars
    from cohort_orders
    group by all
)
select cohort_month, customer_state, activity_month,
       datediff('month', cohort_month, activity_month) as months_since_cohort,
       first(count(*)) over life as cohort_size, count(*) as active_customers,
       sum(n)::bigint as total_orders, sum(spent)::double as total_revenue,
       avg(spent) as avg_revenue_per_customer, avg(n) as avg_orders_per_customer, avg(stars) as avg_review_score,
       100 * count(*) / first(count(*)) over life as retention_rate_pct,
       100 * count(*) / lag(count(*)) over life as mom_retention_pct,
       (sum(sum(spent)) over life)::double as cumulative_revenue,
       (sum(sum(n)) over life)::bigint as cumulative_orders
from visits
group by cohort_month, customer_state, activity_month
window life as (partition by cohort_month, customer_state order by activity_month)
