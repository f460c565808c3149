WITH editions AS (
  SELECT is_new, descriptor_ui, nullif(last(descriptor_name ORDER BY line_no), '') AS name,
         list_sort(list(DISTINCT rtrim(tree_number, '.'))) AS paths
  FROM (SELECT false AS is_new, * FROM vocabulary
        UNION ALL BY NAME SELECT true AS is_new, * FROM next_vocabulary)
  GROUP BY is_new, descriptor_ui)
SELECT descriptor_ui,
       CASE WHEN o.paths IS NULL THEN 'added' WHEN n.paths IS NULL THEN 'retired'
            WHEN o.paths <> n.paths THEN 'moved' ELSE 'renamed' END AS change_kind,
       o.name AS old_name, n.name AS new_name,
       (coalesce(len(n.paths), 0) - coalesce(len(list_intersect(o.paths, n.paths)), 0))::INTEGER
         AS positions_added,
       (coalesce(len(o.paths), 0) - coalesce(len(list_intersect(o.paths, n.paths)), 0))::INTEGER
         AS positions_removed
FROM (FROM editions WHERE NOT is_new) o
FULL JOIN (FROM editions WHERE is_new) n USING (descriptor_ui)
WHERE o.paths IS DISTINCT FROM n.paths OR o.name IS DISTINCT FROM n.name
