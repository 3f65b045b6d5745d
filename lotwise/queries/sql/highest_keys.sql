-- The highest keys in use, dangling references included.
SELECT (SELECT coalesce(max(id), 0) FROM (
            SELECT greatest(production_id, parent_id) AS id FROM production
            UNION ALL
            SELECT production_id FROM workorder)) AS production_id,
       (SELECT coalesce(max(plan_id), 0) FROM workorder) AS plan_id
