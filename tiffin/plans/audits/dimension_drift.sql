-- The dimension rows whose staged name is another.
-- uses: dm_users, dm_restaurants, dm_couriers, stg_users, stg_restaurants, stg_couriers
FROM (
    SELECT 'user' AS entity, user_id AS natural_key, user_name AS loaded_name,
           object_value ->> '$.name' AS current_name
    FROM dm_users JOIN stg_users ON object_id = user_id
    UNION ALL
    SELECT 'restaurant', restaurant_id, restaurant_name, object_value ->> '$.name'
    FROM dm_restaurants JOIN stg_restaurants ON object_id = restaurant_id
    UNION ALL
    SELECT 'courier', courier_id, dm_couriers.courier_name, stg_couriers.courier_name
    FROM dm_couriers JOIN stg_couriers ON object_id = courier_id
)
WHERE loaded_name IS DISTINCT FROM current_name
