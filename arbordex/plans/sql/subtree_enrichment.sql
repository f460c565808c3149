WITH counts AS (
  SELECT node, count(*) AS articles,
         count(*) FILTER (pmid IN (SELECT pmid FROM article_nodes WHERE node = 'A11')) AS shared,
         (SELECT count(DISTINCT pmid) FROM article_nodes) AS everything,
         (SELECT count(*) FROM article_nodes WHERE node = 'A11') AS drawn
  FROM article_nodes WHERE node <> 'A11' AND NOT starts_with(node, 'A11.') GROUP BY node),
outcomes AS (
  SELECT *, unnest(generate_series(shared, least(articles, drawn))) AS k FROM counts
  WHERE shared >= 3 AND shared * everything > articles * drawn),
terms AS (
  SELECT *, lgamma(articles + 1) - lgamma(k + 1) - lgamma(articles - k + 1)
            + lgamma(everything - articles + 1) - lgamma(drawn - k + 1)
            - lgamma(everything - articles - drawn + k + 1)
            - lgamma(everything + 1) + lgamma(drawn + 1) + lgamma(everything - drawn + 1) AS log_p,
         max(log_p) OVER (PARTITION BY node) AS peak
  FROM outcomes)
SELECT node AS tree_number, articles, shared AS shared_articles,
       shared * everything / (articles * drawn) AS fold,
       (peak + ln(sum(exp(log_p - peak)))) / ln(10) AS log10_p
FROM terms GROUP BY node, articles, shared, everything, drawn, peak
