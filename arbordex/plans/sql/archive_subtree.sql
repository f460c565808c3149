SELECT pmid AS "PMID", descriptor_ui AS "MeSH", major_topic AS "MajorTopic",
       tree_number AS "TreeNumber"
FROM annotation_archive WHERE starts_with(tree_number, 'A11.')
