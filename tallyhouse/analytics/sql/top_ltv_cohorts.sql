-- uses: cohort_summary
select ltv_rank, cohort_month_name, customer_ltv, cohort_size from cohort_summary where is_top_five
