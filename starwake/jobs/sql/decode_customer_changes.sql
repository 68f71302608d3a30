-- uses: changes
SELECT seq, op, customer_id, customer_name, customer_address, is_active, change_time FROM changes
WHERE entity = 'customers'
