-- The files without any fault.
-- uses: bad_contracts, quarantine_bad_records
SELECT *
FROM sound_files
ANTI JOIN bad_contracts USING (delivery_id)
ANTI JOIN quarantine_bad_records USING (delivery_id)
