WITH complete AS (
  SELECT DISTINCT pmid, descriptor_ui, major_topic, tree_number FROM annotation_archive
  WHERE pmid IS NOT NULL AND descriptor_ui IS NOT NULL),
held AS (FROM complete WHERE tree_number IS NOT NULL),
due AS (
  SELECT DISTINCT pmid, descriptor_ui, major_topic, node AS tree_number
  FROM complete JOIN closure USING (descriptor_ui))
SELECT *, 'add' AS change_kind FROM (FROM due EXCEPT FROM held)
UNION ALL
SELECT *, 'remove' FROM (FROM held EXCEPT FROM due)
