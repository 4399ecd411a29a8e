WITH printed AS (
    SELECT DISTINCT * REPLACE (
        strftime(timezone('UTC', freigegeben_am) + INTERVAL 1 HOUR, '%Y-%m-%dT%H:%M:%S+01:00') AS freigegeben_am,
        strftime(timezone('UTC', gesperrt_am) + INTERVAL 1 HOUR, '%Y-%m-%dT%H:%M:%S+01:00') AS gesperrt_am,
        rtrim(rtrim(stimmbeteiligung_prozent::VARCHAR, '0'), '.') AS stimmbeteiligung_prozent
    )
    FROM vote_archive
), records AS (
    SELECT
        sender_id, 'abstimmungsresultate_' || abstimmungstag || '.csv' AS file_name,
        row_number() OVER (PARTITION BY sender_id, abstimmungstag ORDER BY geschaeft_id, gemeinde_bfs_nr) AS record_no,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (sender_id)))) AS fields
    FROM printed
)
SELECT sender_id, file_name, record_no, array_to_string([
    if(regexp_matches(field, '[;"\r\n]'), '"' || replace(field, '"', '""') || '"', coalesce(field, ''))
    FOR field IN json_extract_string(fields, '$.*')
], ';') AS record_text
FROM records
UNION ALL
SELECT sender_id, file_name, 0, array_to_string(json_keys(fields), ';') FROM records WHERE record_no = 1
