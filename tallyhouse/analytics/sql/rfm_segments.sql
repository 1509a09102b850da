-- uses: cohort_orders
select *, concat(r_score, f_score, m_score) as rfm_segment
from (
    select *,
           1 + 5 * (rank() over (order by recency_days desc) - 1) // count(*) over () as r_score,
           1 + 5 * (rank() over (order by frequency) - 1) // count(*) over () as f_score,
           1 + 5 * (rank() over (order by monetary) - 1) // count(*) over () as m_score
    from (
        select customer_id, date '2018-10-17' - max(bought_on) as recency_days, count(*) as frequency,
               sum(worth)::double as monetary
        from cohort_orders
        group by all
    )
)
