-- uses: wide_orders
with persons as (
    select days[1] - dayofweek(days[1])::int as cohort_week, days[2] - days[1] as gap
    from (select list(bought_on order by bought_on) as days from wide_orders
          where placed and bought_on <= date '2018-10-17' group by customer_unique_id)
)
select cohort_week, count(*) as new_persons, count(gap) as converted_persons,
       100 * converted_persons / new_persons as conversion_pct,
       count(*) filter (gap <= 30) as returned_0_30, count(*) filter (gap between 31 and 60) as returned_31_60,
       count(*) filter (gap between 61 and 90) as returned_61_90, count(*) filter (gap > 90) as returned_after_90,
       if(cohort_week + 36 > date '2018-10-17', null, 100 * returned_0_30 / new_persons) as conversion_30d_pct,
       if(cohort_week + 66 > date '2018-10-17', null, 100 * (returned_0_30 + returned_31_60) / new_persons)
           as conversion_60d_pct,
       if(cohort_week + 96 > date '2018-10-17', null, 100 * (converted_persons - returned_after_90) / new_persons)
           as conversion_90d_pct,
       avg(gap) as avg_days_to_second, median(gap::double) as median_days_to_second
from persons group by cohort_week
