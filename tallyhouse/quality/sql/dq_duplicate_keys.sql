select table_name, key_id, key_sequence, count(*) as occurrences, count(distinct whole_row) as distinct_rows
from (
    select 'order_items_raw', order_id, order_item_id, to_json(t) from order_items_raw t
    union all select 'order_payments_raw', order_id, payment_sequential, to_json(t) from order_payments_raw t
    union all select 'order_reviews_raw', review_id, null, to_json(t) from order_reviews_raw t
    union all select 'orders_raw', order_id, null, to_json(t) from orders_raw t
    union all select 'customers_raw', customer_id, null, to_json(t) from customers_raw t
    union all select 'products_raw', product_id, null, to_json(t) from products_raw t
    union all select 'sellers_raw', seller_id, null, to_json(t) from sellers_raw t
) keyed(table_name, key_id, key_sequence, whole_row)
group by all
having occurrences > 1
