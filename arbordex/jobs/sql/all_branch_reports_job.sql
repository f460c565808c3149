SELECT split_part(tree_number, '.', 1) AS branch, tree_number, node_name,
       count(DISTINCT pmid) AS articles,
       row_number() OVER (PARTITION BY branch ORDER BY articles DESC, tree_number) AS place
FROM annotation_archive LEFT JOIN name_of ON node = tree_number
WHERE strpos(tree_number, '.') > 1 GROUP BY tree_number, node_name
