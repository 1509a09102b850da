-- uses: wide_orders
-- The dated orders that weren't canceled, with the month of their customer's first.
select *, min(bought_month) over (partition by customer_id) as cohort_month
from wide_orders
where placed and bought_on notnull
