-- uses: dim_customer
select customer_segment, count(*) as customers, 100 * count(*) / sum(count(*)) over () as customer_share_pct,
       avg(total_orders) as avg_orders, 150 * avg_orders as estimated_ltv, avg(avg_review_score) as avg_rating
from dim_customer
where customer_segment <> 'unknown'
group by customer_segment
