SELECT node AS tree_number, node_name, count(DISTINCT pmid) AS articles,
       count(DISTINCT pmid) FILTER (major_topic = 'Y') AS major_articles,
       count(DISTINCT pmid) FILTER (path = node) AS direct_articles
FROM placement_nodes LEFT JOIN heading_entries USING (descriptor_ui) LEFT JOIN name_of USING (node)
GROUP BY node, node_name
