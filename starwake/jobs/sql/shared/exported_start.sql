stored_customers AS (FROM wh_dim_customer),
stored_products AS (FROM wh_dim_product),
stored_orders AS (FROM wh_fact_orders),
stored_lines AS (FROM wh_fact_order_items)
