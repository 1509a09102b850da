-- uses: cohort_orders
select ['month_state', 'month', 'state', 'total'][1 + grouping(bought_month, customer_state)] as level,
       bought_month as month_date, customer_state, count(*) as orders, count(distinct customer_id) as customers
from cohort_orders
group by cube (bought_month, customer_state)
