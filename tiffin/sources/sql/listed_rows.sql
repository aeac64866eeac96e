-- The valid rows of the courier and restaurant lists.
SELECT entity, id, load_ts,
       TRY_CAST(object_value AS JSON) ->> '$._id' AS object_id,
       TRY_CAST(object_value AS JSON) ->> '$.name' AS name
FROM (SELECT 'couriers' AS entity, * FROM deliverysystem_couriers
      UNION ALL SELECT 'restaurants', * FROM deliverysystem_restaurants)
WHERE length(object_id) <= 24 AND name IS NOT NULL
