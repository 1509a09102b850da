-- uses: dim_seller
select seller_tier, count(*) as sellers from dim_seller group by all
