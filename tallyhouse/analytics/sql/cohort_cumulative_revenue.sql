-- uses: mart_customer_retention
select strftime(cohort_month, '%Y-%m') as cohort_month_name, customer_state, months_since_cohort, cohort_size,
       cumulative_revenue, cumulative_revenue / cohort_size as revenue_per_customer
from mart_customer_retention
where year(cohort_month) = 2017 and quarter(cohort_month) = 1 and months_since_cohort <= 12
