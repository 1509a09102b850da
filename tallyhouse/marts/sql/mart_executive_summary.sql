-- uses: executive_quarter_kpis, executive_concentration, mart_customer_retention_quarterly, mart_churn_prediction
-- The numbers are the agreed points that each of six figures adds to the health score.
select q.quarter_start, acquired.*, last_seen.*,
       (case when revenue_growth_qoq_pct >= 20 then 20 when revenue_growth_qoq_pct >= 10 then 15
             when revenue_growth_qoq_pct >= 5 then 10 else 5 end
        + case when quarterly_retention_rate_pct >= 50 then 25 when quarterly_retention_rate_pct >= 40 then 20
               when quarterly_retention_rate_pct >= 30 then 15 else 10 end
        + case when avg_review_score >= 4.5 then 20 when avg_review_score >= 4 then 15
               when avg_review_score >= 3.5 then 10 else 5 end
        + case when geographic_concentration_pct < 30 then 15 when geographic_concentration_pct < 40 then 12
               when geographic_concentration_pct < 50 then 8 else 5 end
        + case when category_concentration_pct < 20 then 10 when category_concentration_pct < 30 then 7 else 5 end
        + case when on_time_delivery_pct >= 90 then 10 when on_time_delivery_pct >= 80 then 7
               when on_time_delivery_pct >= 70 then 5 else 3 end
       )::bigint as strategic_health_score
from executive_quarter_kpis q
join executive_concentration using (quarter_start),
lateral (
    select (sum(cohort_size) filter (quarters_since_cohort = 0))::bigint,
           round(avg(retention_rate_pct) filter (quarters_since_cohort = 1), 10),
           avg(ltv_to_date) filter (quarters_since_cohort = 4)
    from mart_customer_retention_quarterly where cohort_quarter_start = q.quarter_start
) acquired(new_customers_acquired, quarterly_retention_rate_pct, avg_ltv_after_4_quarters),
lateral (
    select sum((churn_status = 'Churned')::int)::bigint, sum((churn_risk_segment = 'Critical Risk')::int)::bigint,
           sum((churn_risk_segment = 'High Risk')::int)::bigint, avg(churn_risk_score)
    from mart_churn_prediction join churn_activity using (customer_id)
    where date_trunc('quarter', last_order_date) = q.quarter_start
) last_seen(churned_customers, critical_risk_customers, high_risk_customers, avg_churn_risk_score)
