-- uses: changes
SELECT seq, op, product_id, product_name, barcode, unity_price, is_active, change_time FROM changes
WHERE entity = 'products'
