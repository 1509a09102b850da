-- uses: wide_orders
with spots as (
    select zip, radians(avg(lat)) as phi, radians(avg(lng)) as lam
    from (select distinct columns('prefix$|_lat$|_lng$') from geolocation_raw) points(zip, lat, lng)
    where lat between -34 and 6 and lng between -74 and -34
    group by zip
),
trips as (
    select delivery_days, overdue,
           sin((a.phi - b.phi) / 2) ^ 2 + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ^ 2 as haversine,
           2 * 6371 * asin(sqrt(haversine)) as km
    from (select distinct order_id, seller_id from order_items_raw)
    join sellers_raw using (seller_id)
    join wide_orders using (order_id)
    left join spots a on a.zip = seller_zip_code_prefix
    left join spots b on b.zip = customer_zip_code_prefix
    where status = 'delivered' and (delivery_days + delivery_delay_days) notnull
)
select case when km < 100 then '<100' when km < 500 then '100-499' when km < 1000 then '500-999'
            when km < 2000 then '1000-1999' when km >= 2000 then '2000+' else 'unknown' end as distance_band,
       count(*) as shipments, avg(km) as avg_km, avg(delivery_days) as avg_delivery_days,
       100 * avg(overdue::int) as late_pct
from trips
group by 1
