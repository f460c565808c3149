SELECT pmid AS "PMID", descriptor_ui AS "MeSH", major_topic AS "MajorTopic", listed AS "TreeNumbers"
FROM heading_entries LEFT JOIN (
  SELECT descriptor_ui, coalesce(string_agg(node, ' ' ORDER BY node), '') AS listed
  FROM (SELECT DISTINCT descriptor_ui FROM vocabulary) LEFT JOIN closure USING (descriptor_ui)
  GROUP BY descriptor_ui) USING (descriptor_ui)
