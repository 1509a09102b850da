-- uses: wide_orders
with taken as (select * from wide_orders where status = 'delivered'),
     persons as (select count(*) as n, sum(worth) as v from taken group by customer_unique_id),
     podium as (select sum(worth) as v from taken where customer_state notnull
                group by customer_state order by v desc limit 3)
select kpi, current_value, near::double as target_6m, far::double as target_12m,
       (round(current_value - target_6m, 9) * if(kpi = 'top3_state_share', -1, 1) >= 0) is true as meets_6m_target
from (values
    ('repeat_customer_rate', (select 100 * avg((n >= 2)::int) from persons), 40, 50),
    ('avg_order_value', (select avg(worth) from taken), 180, 200),
    ('customer_ltv', (select avg(v) from persons), 200, 250),
    ('top3_state_share',
        (select 100 * ifnull(sum(v), 0) from podium) / (select nullif(sum(worth), 0) from taken), 60, 50),
    ('avg_review_score', (select avg(score) from taken), 4.15, 4.25),
    ('on_time_pct', (select 100 * avg(punctual::int) from taken), 94.5, 95)
) card(kpi, current_value, near, far)
