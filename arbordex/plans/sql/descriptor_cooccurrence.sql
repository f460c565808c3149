SELECT a AS descriptor_a, b AS descriptor_b, shared AS articles, total_a AS articles_a,
       total_b AS articles_b,
       shared * (SELECT count(DISTINCT pmid) FROM article_descriptors) / (total_a * total_b) AS lift
FROM descriptor_pairs WHERE a < b AND shared >= 3
