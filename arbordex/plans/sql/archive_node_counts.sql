SELECT tree_number AS "TreeNumber", count(DISTINCT pmid) AS "Count"
FROM annotation_archive WHERE tree_number IS NOT NULL GROUP BY tree_number
