-- uses: cohort_detail
select *, row_number() over (order by round(customer_ltv, 9) desc, cohort_month_name) as ltv_rank,
       ltv_rank <= 5 as is_top_five
from (
    select cohort_month_name, sum(cohort_size)::bigint as cohort_size, sum(total_revenue) as total_revenue,
           avg(columns('_ltv$|^avg_|_pct$'))
    from cohort_detail
    group by all
)
