-- uses: wide_orders
select bucket_order, ['≤7 days', '8-14 days', '15-21 days', '22-30 days', '>30 days'][bucket_order] as delivery_bucket,
       count(*) as orders, avg(score) as avg_review
from (
    select score,
           case when delivery_days <= 7 then 1 when delivery_days <= 14 then 2 when delivery_days <= 21 then 3
                when delivery_days <= 30 then 4 else 5 end::bigint as bucket_order
    from wide_orders
    where delivery_days notnull
)
group by all
