WITH named AS (
  SELECT *, list_filter(qualifiers, lambda q: q.qualifier_ui IS NOT NULL) AS kept
  FROM heading_entries),
aspects AS (
  SELECT pmid, descriptor_ui, major_topic, unnest(if(len(kept) > 0, kept, [NULL])) AS q FROM named)
SELECT node AS tree_number, q.qualifier_ui AS qualifier_ui, count(DISTINCT pmid) AS articles,
       count(DISTINCT pmid) FILTER (major_topic = 'Y' OR q.major_topic = 'Y') AS major_articles
FROM aspects JOIN closure USING (descriptor_ui)
WHERE starts_with(node, 'A11.') GROUP BY 1, 2
