SELECT pmid, descriptor_ui, major_topic, node AS tree_number, sum(copies)::BIGINT AS row_change
FROM (SELECT pmid, descriptor_ui, major_topic, 1 AS copies FROM current_entries
      UNION ALL SELECT pmid, descriptor_ui, major_topic, -1 FROM heading_entries)
JOIN closure USING (descriptor_ui)
GROUP BY ALL HAVING sum(copies) <> 0
