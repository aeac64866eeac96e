SELECT restaurant_key, active_from, active_to, restaurant_name FROM ${dds_restaurants_load}
