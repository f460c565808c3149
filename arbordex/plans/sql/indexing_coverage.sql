WITH classified AS (
  SELECT journal_id, pub_year,
         pmid IN (SELECT pmid FROM heading_entries WHERE descriptor_ui IS NOT NULL) AS has_ids,
         pmid IN (SELECT pmid FROM article_descriptors) AS has_known
  FROM newest_records)
SELECT journal_id, pub_year, count(*) AS articles, count(*) FILTER (NOT has_ids) AS unindexed,
       count(*) FILTER (has_ids AND NOT has_known) AS unknown_only,
       count(*) FILTER (has_known) AS annotated, annotated / articles AS coverage
FROM classified GROUP BY journal_id, pub_year
