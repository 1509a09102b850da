select *, count(*) as failing_rows
from (
    select 'orders_raw', 'customer_id', customer_id from orders_raw anti join customers_raw using (customer_id)
    union all select 'order_items_raw', 'order_id', order_id from order_items_raw anti join orders_raw using (order_id)
    union all select 'order_payments_raw', 'order_id', order_id
        from order_payments_raw anti join orders_raw using (order_id)
    union all select 'order_reviews_raw', 'order_id', order_id
        from order_reviews_raw anti join orders_raw using (order_id)
    union all select 'order_items_raw', 'product_id', product_id
        from order_items_raw anti join products_raw using (product_id)
    union all select 'order_items_raw', 'seller_id', seller_id
        from order_items_raw anti join sellers_raw using (seller_id)
) orphans(table_name, column_name, orphan_id)
where orphan_id notnull
group by all
