-- uses: wide_orders
select customer_state,
       list_sort(list((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6)) as days
from wide_orders
where status = 'delivered' and delivery_days notnull
group by all
