-- uses: fixed_dimensions, exported_star, suite_results
FROM suite_results
