-- The column type of each declared type name.
SELECT * FROM (VALUES
    ('TEXT', 'string'), ('INTEGER', 'bigint'), ('DECIMAL', 'double'), ('REAL', 'double'), ('DOUBLE', 'double'),
    ('NUMERIC', 'double'), ('BOOLEAN', 'boolean'), ('DATE', 'date'), ('DATETIME', 'timestamp_ntz')
) AS types (declared, column_type)
