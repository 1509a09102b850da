-- uses: mart_customer_retention
with grid as (
    select *
    from (
        select strftime(cohort_month, '%Y-%m') as cohort_month_name,
               'm' || months_since_cohort as age, retention_rate_pct
        from mart_customer_retention
        where year(cohort_month) >= 2017
    )
    pivot (avg(retention_rate_pct) for age in (m0, m1, m2, m3, m4, m5, m6, m7, m8, m9, m10, m11, m12))
)
select * from grid union all select 'mean', avg(columns('^m\d+$')) from grid
