SELECT a.pmid, a.descriptor_ui, count(*)::INTEGER AS narrower_count, min(narrow) AS first_narrower
FROM article_descriptors b
JOIN narrower_than ON narrow = b.descriptor_ui
JOIN article_descriptors a ON a.pmid = b.pmid AND a.descriptor_ui = broad
GROUP BY ALL
