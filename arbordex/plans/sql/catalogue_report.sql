SELECT node AS "TreeNumber", node_name AS "Name", total AS "Count"
FROM node_totals LEFT JOIN name_of USING (node)
WHERE starts_with(node, 'A11.')
