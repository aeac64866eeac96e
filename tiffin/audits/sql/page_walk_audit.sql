WITH walks AS (
    SELECT endpoint, walk_id, count(*) AS replies, count(*) FILTER (NOT is_usable) AS bad_replies,
           coalesce(sum(json_array_length(body)) FILTER (is_counted), 0)::BIGINT AS documents,
           generate_series(0, max(page_offset), 50) AS expected,
           coalesce(list(page_offset) FILTER (is_counted), []) AS present,
           max(page_offset) = max(page_offset) FILTER (is_counted AND json_array_length(body) = 0)
               AS ends_empty
    FROM ${page_replies}
    GROUP BY ALL
)
SELECT endpoint, walk_id, replies, bad_replies, documents,
       len(missing) AS missing_pages, list_min(missing) AS first_missing_offset,
       len(missing) = 0 AND ends_empty IS TRUE AS is_complete
FROM (SELECT *, [page FOR page IN expected IF NOT list_contains(present, page)] AS missing FROM walks)
