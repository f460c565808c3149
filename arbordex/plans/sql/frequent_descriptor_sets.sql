WITH corpus AS (
  SELECT count(DISTINCT pmid) AS n, greatest(ceil(n / 1000), 3) AS needed FROM article_descriptors),
items AS (
  SELECT pmid, descriptor_ui AS d
  FROM article_descriptors JOIN descriptor_totals USING (descriptor_ui)
  WHERE total >= (SELECT needed FROM corpus)),
triples AS (
  SELECT pmid, [a.d, b.d, c.d] AS members
  FROM items a JOIN items b USING (pmid) JOIN items c USING (pmid) WHERE a.d < b.d AND b.d < c.d
  QUALIFY count(*) OVER (PARTITION BY members) >= (SELECT needed FROM corpus)),
quadruples AS (
  SELECT pmid, list_append(members, d) FROM triples JOIN items USING (pmid) WHERE d > members[3])
SELECT array_to_string(members, ' ') AS descriptors, len(members)::INTEGER AS set_size,
       count(*) AS articles, count(*) / (SELECT n FROM corpus) AS support
FROM (FROM triples UNION ALL FROM quadruples)
GROUP BY members HAVING count(*) >= (SELECT needed FROM corpus)
