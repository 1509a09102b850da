select *, price + freight_value as total_item_value, (price < 0 or freight_value < 0) is true as has_negative_values
from order_items_raw
