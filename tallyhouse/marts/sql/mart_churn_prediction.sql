-- uses: churn_activity
-- The numbers are the agreed points of each risk signal, the signals' weights, and the bounds of the labels.
select customer_id,
       case when days > 180 then 100 when days > 120 then 80 when days > 90 then 60 when days > 60 then 40
            when days > 30 then 20 else 0 end::bigint as recency_risk_score,
       case when orders_last_90_days = 0 and orders_previous_90_days > 0 then 100
            when orders_last_90_days < orders_previous_90_days then 60
            when orders_last_90_days = orders_previous_90_days then 30
            else 0 end::bigint as engagement_risk_score,
       case when revenue_last_90_days = 0 and revenue_previous_90_days > 0 then 100
            when revenue_last_90_days < revenue_previous_90_days / 2 then 70
            when revenue_last_90_days < revenue_previous_90_days then 40
            else 0 end::bigint as spend_risk_score,
       case when review < 2.5 then 80 when review < 3.5 then 50 when review < 4 then 20
            else 0 end::bigint as satisfaction_risk_score,
       case when late_delivery_rate_pct > 50 then 70 when late_delivery_rate_pct > 30 then 40
            when late_delivery_rate_pct > 15 then 20 else 0 end::bigint as service_risk_score,
       case when cancellation_rate_pct > 20 then 60 when cancellation_rate_pct > 10 then 30
            else 0 end::bigint as cancellation_risk_score,
       (35 * recency_risk_score + 20 * engagement_risk_score + 20 * spend_risk_score + 15 * satisfaction_risk_score
        + 5 * service_risk_score + 5 * cancellation_risk_score) / 100 as churn_risk_score,
       churn_risk_score / 100 as churn_probability,
       case when churn_risk_score >= 80 then 'Critical Risk'
            when churn_risk_score >= 60 then 'High Risk'
            when churn_risk_score >= 40 then 'Medium Risk'
            when churn_risk_score >= 20 then 'Low Risk'
            else 'Healthy' end as churn_risk_segment,
       case when days > 180 then 'Churned' when days > 90 then 'At Risk' when days > 60 then 'Declining'
            else 'Active' end as churn_status
from (select *, days_since_last_order as days, round(avg_review_score, 9) as review from churn_activity)
