-- All columns but the surrogate.
SELECT object_id, name, updated_ts FROM ${listed_names} WHERE entity = 'couriers'
