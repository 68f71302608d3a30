-- uses: fixed_dimensions, corrections, exported_start, loaded_star, listings
FROM warehouse_listing
