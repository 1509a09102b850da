-- uses: cohort_summary, retention_curves
select *, 1.2 * avg_ltv as target_ltv,
       (round(avg_loyal_pct, 9) < 30) is true as needs_loyalty_program,
       (round(month3_retention_pct, 9) < 50) is true as needs_win_back,
       (round(avg_one_time_pct, 9) > 50) is true as needs_second_purchase_campaign
from (
    select first(cohort_month_name order by ltv_rank) as best_cohort, max(customer_ltv) as best_cohort_ltv,
           avg(loyal_pct) as avg_loyal_pct, avg(one_time_pct) as avg_one_time_pct, avg(customer_ltv) as avg_ltv,
           (select avg_retention_pct from retention_curves where months_since_cohort = 3) as month3_retention_pct
    from cohort_summary
)
