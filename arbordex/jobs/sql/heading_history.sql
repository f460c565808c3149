WITH steps AS (
  SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY revised_at NULLS FIRST, update_id) AS step
  FROM (SELECT DISTINCT ON (update_id) * FROM citation_updates)),
held AS (
  SELECT pmid, descriptor_ui, 0 AS step FROM heading_entries
  UNION
  SELECT pmid, unnest(headings).descriptor_ui, step FROM steps WHERE change_kind <> 'delete'),
runs AS (
  SELECT pmid, descriptor_ui, min(step) AS first_step, max(step) AS last_step
  FROM (SELECT *, step - row_number() OVER (PARTITION BY pmid, descriptor_ui ORDER BY step) AS run
        FROM held WHERE descriptor_ui IS NOT NULL)
  GROUP BY pmid, descriptor_ui, run)
SELECT r.pmid, descriptor_ui,
       (row_number() OVER (PARTITION BY r.pmid, descriptor_ui ORDER BY first_step))::INTEGER
         AS spell,
       a.update_id AS added_by, a.revised_at AS valid_from,
       z.update_id AS removed_by, z.revised_at AS valid_to
FROM runs r
LEFT JOIN steps a ON a.pmid = r.pmid AND a.step = first_step
LEFT JOIN steps z ON z.pmid = r.pmid AND z.step = last_step + 1
