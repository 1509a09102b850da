-- uses: mart_customer_retention_quarterly, mart_unit_economics
-- The numbers are the margin and the agreed grades of a cohort's return on its acquisition cost.
with campaigns as (
    select date_trunc('quarter', month)::date as cohort_quarter_start,
           upper(regexp_replace(customer_state, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) as customer_state,
           sum(spend::decimal(18, 2))::double as spent, sum(customers_acquired)::bigint as won
    from (select distinct * from marketing_spend_raw) group by 1, 2
),
estimates as (select distinct customer_state, cac as estimate from mart_unit_economics)
select cohort_quarter_start, customer_state, customer_city, quarters_since_cohort, ltv_to_date,
       ifnull(spent, 0) as state_spend, ifnull(won, 0) as state_customers_acquired,
       if(spent > 0 and won > 0, spent / won, estimate) as cac,
       if(spent > 0 and won > 0, 'marketing_spend', 'estimate') as cac_data_source,
       ltv_to_date - cac as customer_profit,
       round(ltv_to_date / cac, 12) as ltv_cac_ratio,
       ltv_cac_ratio >= 1 as has_paid_back_cac,
       0.45 * cumulative_revenue as estimated_gross_profit,
       estimated_gross_profit - cac as contribution_margin_per_customer,
       if(has_paid_back_cac and lag(ltv_to_date) over life < cac, quarters_since_cohort, null) as payback_quarter,
       case when ltv_cac_ratio >= 4 and retention_rate_pct >= 50 then 90
            when ltv_cac_ratio >= 3 and retention_rate_pct >= 40 then 75
            when ltv_cac_ratio >= 2 and retention_rate_pct >= 30 then 60
            when ltv_cac_ratio >= 1.5 and retention_rate_pct >= 20 then 45
            when ltv_cac_ratio >= 1 then 30
            else 15 end::bigint as cohort_health_score,
       case when ltv_cac_ratio < 1 then 'CRITICAL: Not recovering CAC'
            when ltv_cac_ratio < 2 then 'WARNING: Low margins'
            when ltv_cac_ratio < 3 then 'ACCEPTABLE: Room for improvement'
            when ltv_cac_ratio < 4 then 'GOOD: Healthy unit economics'
            else 'EXCELLENT: Strong unit economics' end as unit_economics_status
from mart_customer_retention_quarterly
join estimates using (customer_state)
left join campaigns using (cohort_quarter_start, customer_state)
window life as (partition by cohort_quarter_start, customer_state, customer_city order by quarters_since_cohort)
