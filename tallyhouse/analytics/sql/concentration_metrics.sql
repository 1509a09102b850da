-- uses: customer_segments, category_leaders, state_leaders
select (select customer_share_pct from customer_segments where customer_segment = 'loyal') as loyal_share_pct,
       (select customer_segment from customer_segments order by estimated_ltv desc limit 1) as highest_ltv_segment,
       (select distinct top3_share_pct from category_leaders) as top3_category_share_pct,
       (select distinct top3_share_pct from state_leaders) as top3_state_share_pct
