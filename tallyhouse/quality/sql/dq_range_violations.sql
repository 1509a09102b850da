-- uses: stg_orders
select * exclude (highest)
from (
    select 'orders_raw', 'delivery_days', order_id, delivery_days::double, 365 from stg_orders
    union all select 'products_raw', 'product_weight_g', product_id, product_weight_g, 100000 from products_raw
    union all select 'order_items_raw', 'price', order_id, price, 10000 from order_items_raw
    union all select 'order_items_raw', 'freight_value', order_id, freight_value, 1000 from order_items_raw
    union all select 'order_payments_raw', 'payment_value', order_id, payment_value, 100000 from order_payments_raw
) numbers(table_name, column_name, row_id, bad_value, highest)
where bad_value not between 0 and highest
