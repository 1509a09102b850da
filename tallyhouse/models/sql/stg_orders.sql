select *,
       date_sub('hour', order_purchase_timestamp, order_delivered_customer_date) // 24 as delivery_days,
       date_sub('hour', order_estimated_delivery_date, order_delivered_customer_date) // 24 as delivery_delay_days,
       order_delivered_customer_date notnull as is_delivered,
       (order_status = 'delivered' and not is_delivered) is true as has_data_quality_issue
from orders_raw
