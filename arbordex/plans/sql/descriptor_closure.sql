SELECT descriptor_ui, node AS tree_number, len(string_split(node, '.'))::INTEGER AS depth,
       bool_or(node = path) AS is_position, count(*)::INTEGER AS positions
FROM placement_nodes GROUP BY descriptor_ui, node
