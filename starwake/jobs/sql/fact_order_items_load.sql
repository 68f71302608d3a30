-- uses: changes, fixed_dimensions, empty_start, loaded_star, listings
SELECT * EXCLUDE (action) FROM line_listing
