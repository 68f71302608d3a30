-- uses: changes, fixed_dimensions, exported_start, loaded_star, listings
FROM warehouse_listing
