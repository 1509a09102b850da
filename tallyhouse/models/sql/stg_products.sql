select * rename (
           product_category_name as product_category_name_pt,
           product_name_lenght as product_name_length,
           product_description_lenght as product_description_length
       ),
       ifnull(product_category_name, 'uncategorized') as product_category_name_en,
       product_length_cm * product_height_cm * product_width_cm as product_volume_cm3,
       product_category_name isnull as has_missing_category,
       (product_volume_cm3 + product_weight_g) isnull as has_missing_dimensions
from products_raw
