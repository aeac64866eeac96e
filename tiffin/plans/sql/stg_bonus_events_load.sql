SELECT *,
       CASE WHEN id <= (SELECT max(id) FROM bonussystem_events WHERE event_ts < TIMESTAMP '2023-02-01')
            THEN 1 ELSE 2 END AS run_no
FROM ${valid_events}
