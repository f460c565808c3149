SELECT tree_number AS "TreeNumber", node_name AS "Name", count(DISTINCT pmid) AS "Count"
FROM annotation_archive LEFT JOIN name_of ON node = tree_number
WHERE starts_with(tree_number, 'A11.') GROUP BY ALL
