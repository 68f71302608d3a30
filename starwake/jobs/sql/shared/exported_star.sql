dim_customer AS (FROM wh_dim_customer),
dim_product AS (FROM wh_dim_product),
fact_orders AS (FROM wh_fact_orders),
fact_order_items AS (FROM wh_fact_order_items)
