SELECT pmid AS "PMID", descriptor_ui AS "MeSH", major_topic AS "MajorTopic", node AS "TreeNumber"
FROM heading_entries JOIN closure USING (descriptor_ui)
