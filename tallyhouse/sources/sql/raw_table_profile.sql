with counted(table_name, counts) as (
    select 'orders_raw', to_json(t)
    from (select [count(*), count(columns(*)), count(distinct columns(*))] from orders_raw) t
    union all
    select 'customers_raw', to_json(t)
    from (select [count(*), count(columns(*)), count(distinct columns(*))] from customers_raw) t
    union all
    select 'order_items_raw', to_json(t)
    from (select [count(*), count(columns(*)), count(distinct columns(*))] from order_items_raw) t
    union all
    select 'order_payments_raw', to_json(t)
    from (select [count(*), count(columns(*)), count(distinct columns(*))] from order_payments_raw) t
    union all
    select 'order_reviews_raw', to_json(t)
    from (select [count(*), count(columns(*)), count(distinct columns(*))] from order_reviews_raw) t
    union all
    select 'products_raw', to_json(t)
    from (select [count(*), count(columns(*)), count(distinct columns(*))] from products_raw) t
    union all
    select 'sellers_raw', to_json(t)
    from (select [count(*), count(columns(*)), count(distinct columns(*))] from sellers_raw) t
    union all
    select 'geolocation_raw', to_json(t)
    from (select [count(*), count(columns(*)), count(distinct columns(*))] from geolocation_raw) t
    union all
    select 'product_category_translation_raw', to_json(t)
    from (select [count(*), count(columns(*)), count(distinct columns(*))] from product_category_translation_raw) t
)
select table_name, column_name, list_position(json_keys(counts), column_name)::bigint as ordinal,
       (counts -> column_name -> 0)::bigint as row_count,
       row_count - (counts -> column_name -> 1)::bigint as null_count,
       (counts -> column_name -> 2)::bigint as distinct_count
from (select *, unnest(json_keys(counts)) as column_name from counted)
