WITH matches AS (
  SELECT pmid, string_agg(DISTINCT descriptor_ui, ' ' ORDER BY descriptor_ui) AS descriptors,
         count(*) FILTER (major_topic = 'Y') > 0 AS is_major
  FROM heading_entries JOIN subtree_descriptors USING (descriptor_ui) GROUP BY pmid)
SELECT pmid, pmid_version, journal_id, pub_year, title, descriptors, is_major
FROM matches JOIN newest_records USING (pmid)
