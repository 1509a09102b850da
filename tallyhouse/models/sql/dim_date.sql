with purchases as (select make_timestamp(epoch_us(order_purchase_timestamp))::date as bought_on from orders_raw)
select md5(d::varchar) as date_key, d as date_day, year(d) as year, quarter(d) as quarter, month(d) as month,
       strftime(d, '%U')::bigint as week_of_year, dayofweek(d) + 1 as day_of_week, dayofyear(d) as day_of_year,
       day(d) as day_of_month, monthname(d) as month_name, monthname(d)[:3] as month_name_short,
       dayname(d) as day_name, dayname(d)[:3] as day_name_short,
       strftime(d, '%Y-%m') as year_month, year(d) || '-Q' || quarter(d) as year_quarter,
       isodow(d) > 5 as is_weekend, isodow(d) <= 5 as is_weekday,
       day(d) = 1 as is_month_start, day(d + 1) = 1 as is_month_end,
       d - 1 as previous_day, d + 1 as next_day, d - 7 as same_day_last_week,
       (d - to_months(1))::date as same_day_last_month, (d - to_years(1))::date as same_day_last_year,
       (select count(*) from purchases where bought_on = d) as total_orders
from (select unnest(range(timestamp '2016-09-04', timestamp '2018-10-17', to_days(1)))::date as d)
