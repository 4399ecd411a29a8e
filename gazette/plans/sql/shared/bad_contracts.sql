-- The data deliveries with an unsupported type or an unknown model.
-- uses: resolve_delivery_contracts
SELECT DISTINCT delivery_id FROM resolve_delivery_contracts WHERE column_type = 'unsupported' OR NOT model_known
