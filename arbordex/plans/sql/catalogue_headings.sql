SELECT pmid AS "PMID", descriptor_ui AS "MeSH", major_topic AS "MajorTopic" FROM heading_entries
