-- uses: whole_archive, broker_feed, changes, fixed_dimensions, empty_start, loaded_star, listings
FROM warehouse_listing
