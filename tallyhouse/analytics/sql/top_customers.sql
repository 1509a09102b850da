-- uses: dim_customer
select row_number() over (order by total_orders desc, customer_id) as rank, customer_id, customer_city,
       customer_state, total_orders, delivered_orders, avg_review_score, customer_segment
from dim_customer
where customer_segment <> 'unknown'
qualify rank <= 25
