-- uses: resource_addresses
SELECT * EXCLUDE (provisional) FROM resource_addresses WHERE NOT provisional
