-- uses: changes, fixed_dimensions, empty_start, loaded_star, suite_results
WITH tables AS (
    SELECT table_name, max(element_count) AS row_count, count(*) AS check_count,
        count(*) FILTER (NOT success) AS failed_count,
        bool_and(success) AS passed
    FROM suite_results GROUP BY table_name
)
FROM tables
UNION ALL
SELECT 'all', sum(row_count)::BIGINT, sum(check_count)::BIGINT, sum(failed_count)::BIGINT, bool_and(passed) FROM tables
