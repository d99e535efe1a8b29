-- uses: row_counts, build_star_schema
SELECT table_name, 'operational' AS layer, row_count FROM row_counts
UNION ALL
SELECT table_name, if(starts_with(table_name, 'agg_'), 'rollup', 'star'), row_count
FROM build_star_schema
