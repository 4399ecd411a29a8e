-- The data records under a sound header.
-- uses: sound_files
SELECT r.*, (len(r.fields) = len(f.names)) IS NOT TRUE AS malformed
FROM split_records r JOIN sound_files f USING (delivery_id)
WHERE r.record_no <> 0
