-- uses: mart_customer_retention
select months_since_cohort, avg(retention_rate_pct) as avg_retention_pct, count(*) as cohort_rows,
       sum(active_customers)::bigint as active_customers
from mart_customer_retention
where year(cohort_month) = 2017 and month(cohort_month) <= 6 and months_since_cohort <= 12
group by all
