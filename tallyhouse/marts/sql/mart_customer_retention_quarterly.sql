-- uses: wide_orders
with taken as (
    select *, min(bought_quarter) over (partition by customer_id) as cohort_quarter_start
    from wide_orders
    where fulfillable and bought_on notnull
),
members as (
    select cohort_quarter_start, customer_state, customer_city, count(*) as cohort_size,
           count(*) filter (account_orders >= 3) as loyal_customers_at_cohort,
           count(*) filter (account_orders = 2) as repeat_customers_at_cohort,
           count(*) filter (account_orders = 1) as one_time_customers_at_cohort,
           avg(worth) as avg_first_order_value
    from (select distinct on (customer_id) * from taken order by worth)
    group by all
),
buying as (
    select cohort_quarter_start, customer_state, customer_city,
           datediff('quarter', cohort_quarter_start, bought_quarter) as quarters_since_cohort,
           count(distinct customer_id) as active_customers, count(*) as total_orders, sum(worth) as takings
    from taken
    group by all
)
select * exclude (takings),
       year(cohort_quarter_start) || '-Q' || quarter(cohort_quarter_start) as cohort_quarter_label,
       takings::double as total_revenue, takings / total_orders as avg_order_value,
       total_orders / active_customers as avg_orders_per_customer,
       100 * active_customers / cohort_size as retention_rate_pct,
       (sum(takings) over life)::double as cumulative_revenue,
       (sum(total_orders) over life)::bigint as cumulative_orders,
       cumulative_revenue / cohort_size as ltv_to_date
from buying natural join members
window life as (partition by cohort_quarter_start, customer_state, customer_city order by quarters_since_cohort)
