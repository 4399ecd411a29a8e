-- The incoming sheets of deliveries that have exactly one.
SELECT * FROM incoming_sheets QUALIFY count(*) OVER (PARTITION BY delivery_id) = 1
