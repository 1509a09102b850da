-- Every order line with decimal amounts, and with a category if its product is known.
select l.order_id, l.order_item_id, l.product_id, l.seller_id,
       l.price::decimal(20, 2) as price,
       l.freight_value::decimal(20, 2) as freight,
       l.price::decimal(20, 2) + freight as amount,
       if(p.product_id notnull, ifnull(p.product_category_name, 'uncategorized'), null) as category,
       p.product_category_name as stored_category,
       p.product_weight_g as grams
from order_items_raw l
left join products_raw p on p.product_id = l.product_id
