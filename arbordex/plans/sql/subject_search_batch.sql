WITH node_sets AS (SELECT pmid, list(node) AS nodes FROM article_nodes GROUP BY pmid),
candidates AS (
  SELECT DISTINCT search_id, pmid
  FROM (SELECT search_id, unnest(all_of || any_of) AS node FROM active_searches)
  JOIN article_nodes USING (node)),
matches AS (
  SELECT search_id, pmid
  FROM candidates JOIN active_searches USING (search_id) JOIN node_sets USING (pmid)
  WHERE list_has_all(nodes, all_of) AND (len(any_of) = 0 OR list_has_any(nodes, any_of))
    AND NOT list_has_any(nodes, none_of))
SELECT search_id, count(pmid) AS articles, min(pmid) AS first_pmid, max(pmid) AS last_pmid
FROM subject_searches LEFT JOIN matches USING (search_id) GROUP BY search_id
