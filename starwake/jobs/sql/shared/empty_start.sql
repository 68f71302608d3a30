stored_customers AS (FROM wh_dim_customer WHERE false),
stored_products AS (FROM wh_dim_product WHERE false),
stored_orders AS (FROM wh_fact_orders WHERE false),
stored_lines AS (FROM wh_fact_order_items WHERE false)
