WITH dated AS (
  SELECT pmid, node, pub_year FROM article_nodes JOIN newest_records USING (pmid)
  WHERE pub_year IS NOT NULL),
year_totals AS (SELECT pub_year, count(DISTINCT pmid) AS total FROM dated GROUP BY ALL),
counts AS (
  SELECT node, pub_year, count(*) AS n FROM dated WHERE starts_with(node, 'A11.') GROUP BY ALL)
SELECT c.node AS tree_number, c.pub_year, c.n AS articles, c.n / total AS share,
       c.n - coalesce(p.n, 0) AS year_change,
       (sum(c.n) OVER (PARTITION BY c.node ORDER BY c.pub_year))::BIGINT AS running_total
FROM counts c JOIN year_totals USING (pub_year)
LEFT JOIN counts p ON p.node = c.node AND p.pub_year = c.pub_year::BIGINT - 1
