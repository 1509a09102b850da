-- uses: wide_orders
select order_id, bought_on as order_purchase_date, md5(customer_id) as customer_key, worth::double as total_order_value
from wide_orders
where bought_month = '2018-08-01' and status = 'delivered'
