-- uses: dim_customer, dim_product, dim_seller, fact_orders
with keys as (
    select model, column_name, count(*) filter (value notnull and n > 1) as repeated,
           ifnull(sum(n) filter (value isnull), 0) as missing
    from (
        select unnest(['dim_customer', 'dim_product', 'dim_seller', 'fact_orders']) as model,
               unnest(['customer', 'product', 'seller', 'order']) || suffix as column_name
        from unnest(['_key', '_id']) suffixes(suffix)
    )
    left join (
        select name as column_name, value, count(*) as n
        from (
            select name, value from dim_customer unpivot include nulls (value for name in (customer_key, customer_id))
            union all
            select name, value from dim_product unpivot include nulls (value for name in (product_key, product_id))
            union all
            select name, value from dim_seller unpivot include nulls (value for name in (seller_key, seller_id))
            union all
            select name, value from fact_orders unpivot include nulls (value for name in (order_key, order_id))
        )
        group by all
    ) using (column_name)
    group by all
)
select * replace (failures::bigint as failures),
       if(failures = 0, 'pass', if(check_name = 'expression', 'warn', 'fail')) as status
from (
    select model, column_name, unnest(['unique', 'not_null']), unnest([repeated, missing]) from keys
    union all
    select 'dim_customer', unnest(['customer_segment', 'total_orders']), unnest(['accepted_values', 'range']),
           unnest([least(count(*) filter (total_orders = 0), 1), count(*) filter (total_orders > 1000)])
    from dim_customer
    union all
    select 'fact_orders',
           unnest(['customer_key', 'order_status', 'order_status', 'total_order_value', 'total_payment_value',
                   'review_score', 'has_payment_mismatch']),
           unnest(['relationship', 'not_null', 'accepted_values', 'range', 'range', 'range', 'expression']),
           unnest([count(*) filter (customer_key not in (select customer_key from dim_customer)),
                   count(*) - count(order_status),
                   count(distinct order_status) filter (order_status not in ('delivered', 'shipped', 'canceled',
                       'unavailable', 'invoiced', 'processing', 'created', 'approved')),
                   count(*) filter (total_order_value not between 0 and 100000),
                   count(*) filter (total_payment_value not between 0 and 100000),
                   count(*) filter (review_score not between 1 and 5),
                   count(*) filter (abs(total_payment_value - total_order_value) >= 10 and not has_payment_mismatch)])
    from fact_orders
) counted(model, column_name, check_name, failures)
