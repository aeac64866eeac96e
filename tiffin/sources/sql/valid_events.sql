-- The valid bonus events, once each.
SELECT DISTINCT *
FROM bonussystem_events
WHERE id >= 0 AND event_ts IS NOT NULL AND event_type IS NOT NULL AND event_value IS NOT NULL
