-- uses: raw_table_profile
select table_name, row_count, distinct_rows, sum(null_count)::bigint as null_cells
from raw_table_profile
join (
    select 'orders_raw', count(distinct t) from orders_raw t
    union all select 'customers_raw', count(distinct t) from customers_raw t
    union all select 'order_items_raw', count(distinct t) from order_items_raw t
    union all select 'order_payments_raw', count(distinct t) from order_payments_raw t
    union all select 'order_reviews_raw', count(distinct t) from order_reviews_raw t
    union all select 'products_raw', count(distinct t) from products_raw t
    union all select 'sellers_raw', count(distinct t) from sellers_raw t
    union all select 'geolocation_raw', count(distinct t) from geolocation_raw t
    union all select 'product_category_translation_raw', count(distinct t) from product_category_translation_raw t
) different(table_name, distinct_rows) using (table_name)
group by all
