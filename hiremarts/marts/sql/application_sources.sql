SELECT app_id, source_id, origin.lookup_name AS src, category.lookup_name AS src_cat
FROM application
JOIN lookups origin ON origin.kind = 'source' AND origin.lookup_id = source_id
JOIN lookups category ON category.kind = 'source_category' AND category.lookup_id = origin.category_id
