SELECT entity, load_ts, object_key, count(*) AS row_count, count(DISTINCT content) AS variants,
       max(id) AS winner_id
FROM (SELECT entity, load_ts, object_id AS object_key, id, name AS content FROM ${listed_rows}
      UNION ALL
      SELECT 'deliveries', load_ts, delivery_id, id, to_json(content)::VARCHAR
      FROM ${delivery_rows} WHERE is_valid)
GROUP BY ALL
HAVING count(*) > 1
