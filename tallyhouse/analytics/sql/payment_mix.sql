-- uses: fact_orders
select row_number() over (order by count(*) desc, payment_types) as rank, payment_types, count(*) as orders,
       round(sum(total_payment_value), 2) as total_paid, avg(max_installments) as avg_installments
from fact_orders
where order_status = 'delivered' and payment_methods_count > 0
group by payment_types
qualify rank <= 10
