-- uses: clean_events
SELECT raw.* EXCLUDE (loaded_at) REPLACE (
    if(e.pharmacy = 'DIP', 'OPT', raw.pharmacy) AS pharmacy,
    if(e.transfer_to = 'DIP', 'OPT', raw.transfer_to) AS transfer_to
)
FROM status_log raw
JOIN clean_events e ON e.status_id = raw.status_id
WHERE (e.status = 'TRANSFERRED' AND e.pharmacy = 'DIP' AND e.transfer_to = 'OPT') IS NOT TRUE
