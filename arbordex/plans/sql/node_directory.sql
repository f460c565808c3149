WITH nodes AS (
  SELECT DISTINCT node,
         if(contains(node, '.'), regexp_replace(node, '\.[^.]*$', ''), NULL) AS parent
  FROM closure),
sizes AS (
  SELECT a.node, a.parent, count(*) FILTER (b.parent = a.node) AS children,
         count(*) FILTER (starts_with(b.node, a.node || '.')) AS descendants
  FROM nodes a JOIN nodes b ON split_part(a.node, '.', 1) = split_part(b.node, '.', 1)
  GROUP BY ALL)
SELECT node AS tree_number, parent, last(descriptor_name ORDER BY line_no) AS node_name,
       last(descriptor_ui ORDER BY line_no) AS descriptor_ui,
       count(DISTINCT descriptor_name)::INTEGER AS distinct_names, children, descendants
FROM sizes LEFT JOIN vocabulary v ON v.tree_number = node
GROUP BY node, parent, children, descendants
