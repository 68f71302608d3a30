-- uses: changes, fixed_dimensions, empty_start, loaded_star
SELECT seq, order_id, customer_id, status, reason,
    EXISTS (FROM order_changes later WHERE later.order_id = o.order_id AND later.seq > o.seq
        AND later.reason IS NULL) AS recovered
FROM order_changes o
WHERE reason IS NOT NULL
