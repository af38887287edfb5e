-- The status log with its text upper-cased and right-trimmed.
SELECT * REPLACE (
    upper(rtrim(pharmacy, ' ')) AS pharmacy,
    upper(rtrim(status, ' ')) AS status,
    upper(rtrim(sub_status, ' ')) AS sub_status,
    upper(rtrim(record_type, ' ')) AS record_type,
    upper(rtrim(transfer_to, ' ')) AS transfer_to
)
FROM status_log
