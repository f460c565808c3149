SELECT count(*) AS n_lines, count(DISTINCT descriptor_ui) AS n_descriptors,
       count(DISTINCT tree_number) AS n_tree_numbers,
       count(DISTINCT (descriptor_ui, tree_number)) AS n_positions
FROM vocabulary
