SELECT endpoint, walk_id, page_offset, entry_no::INTEGER AS entry_no,
       CASE WHEN endpoint = 'deliveries' THEN entry ->> '$.delivery_id' ELSE entry ->> '$._id' END
           AS object_key,
       entry::VARCHAR AS object_value
FROM (SELECT endpoint, walk_id, page_offset,
             unnest(json_extract(body, '$[*]')) AS entry,
             generate_subscripts(json_extract(body, '$[*]'), 1) AS entry_no
      FROM ${page_replies}
      WHERE is_counted)
