-- uses: daily_sales_rows
select order_date, customer_state, customer_city, product_category, product_tier,
       count(distinct order_id) as total_orders,
       count(order_delivered_customer_date) as delivered_orders,
       count(*) filter (punctual) as on_time_deliveries,
       count(*) filter (has_data_quality_issue) as quality_issues,
       count(*) filter (pay_gap >= 0.02) as payment_mismatches,
       count(*) filter (mood = 'positive') as positive_reviews,
       count(*) filter (mood = 'neutral') as neutral_reviews,
       count(*) filter (mood = 'negative') as negative_reviews,
       avg(delivery_days) as avg_delivery_days, avg(installments) as avg_installments,
       least(100, 100 * delivered_orders / total_orders) as delivery_rate_pct,
       100 * avg(punctual::int) filter (is_delivered) as on_time_rate_pct,
       100 * positive_reviews / total_orders as positive_review_rate_pct,
       100 * payment_mismatches / total_orders as payment_mismatch_rate_pct,
       100 * quality_issues / total_orders as quality_issue_rate_pct
from daily_sales_rows
group by all
