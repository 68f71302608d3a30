-- uses: changes
SELECT seq, op, order_item_id, order_id, product_id, quantity, change_time FROM changes WHERE entity = 'order_items'
