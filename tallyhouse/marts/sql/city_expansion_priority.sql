-- uses: mart_geographic_performance
-- The thresholds and labels are the agreed rules for classifying a city; the first that applies wins.
select customer_state, customer_city,
       row_number() over (state order by total_revenue desc, customer_city) as city_revenue_rank_in_state,
       row_number() over (state order by total_customers desc, customer_city) as city_customer_rank_in_state,
       row_number() over (order by total_revenue desc, customer_state, customer_city) as city_revenue_rank_overall,
       case when spend < 100 and total_customers > 50 then 'High Potential'
            when spend >= 200 and total_customers > 100 then 'Established'
            when spend >= 150 and total_customers < 50 then 'Premium Niche'
            when spend < 100 and total_customers < 50 then 'Developing'
            else 'Mature' end as market_maturity,
       case when retention_rate_pct > 50 and on_time_delivery_pct > 80 and review > 4 then 'Expand Aggressively'
            when retention_rate_pct > 30 and on_time_delivery_pct > 70 then 'Expand Cautiously'
            when retention_rate_pct < 30 or on_time_delivery_pct < 60 then 'Fix Operations First'
            else 'Monitor' end as expansion_priority,
       cancellation_rate_pct > 5 as high_cancellation_risk,
       late_delivery_pct > 20 as delivery_risk,
       (review < 3.5) is true as satisfaction_risk
from (
    select *, round(revenue_per_customer, 9) as spend, round(avg_review_score, 9) as review
    from mart_geographic_performance
)
window state as (partition by customer_state)
