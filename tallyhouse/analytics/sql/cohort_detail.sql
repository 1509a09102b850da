-- uses: mart_customer_cohorts
select cohort_month, strftime(cohort_month, '%Y-%m') as cohort_month_name, customer_state, cohort_size, total_revenue,
       customer_ltv, avg_orders_per_customer, avg_review_score, columns('^(loyal|repeat|one_time)_')
from mart_customer_cohorts
where year(cohort_month) >= 2017
