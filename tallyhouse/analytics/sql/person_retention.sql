-- uses: cohort_orders
select cohort_month, months_since_cohort, first(persons) over life as cohort_size, persons as active_persons,
       100 * persons / cohort_size as retention_rate_pct, takings::double as total_revenue,
       sum(takings) over life / cohort_size as ltv_to_date
from (
    select since as cohort_month, datediff('month', since, bought_month) as months_since_cohort,
           count(distinct customer_unique_id) as persons, sum(worth) as takings
    from (select *, min(bought_month) over (partition by customer_unique_id) as since from cohort_orders)
    group by all
)
window life as (partition by cohort_month order by months_since_cohort)
