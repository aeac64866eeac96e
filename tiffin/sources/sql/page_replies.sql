-- Every reply of the delivery API, whether it is usable, and whether it is the one that counts.
SELECT *,
       (id = max(id) FILTER (is_usable) OVER (PARTITION BY endpoint, walk_id, page_offset)) IS TRUE
           AS is_counted
FROM (SELECT *, TRY_CAST(page_body AS JSON) AS body,
             (http_status = 200 AND json_type(body) = 'ARRAY') IS TRUE AS is_usable
      FROM deliverysystem_pages)
