-- uses: clean_events
SELECT * REPLACE (
           if(pharmacy = 'DIP', 'OPT', pharmacy) AS pharmacy,
           if(transfer_to = 'DIP', 'OPT', transfer_to) AS transfer_to
       ),
       e.status = 'TRANSFERRED' AND e.pharmacy <> 'TWT'
           AND NOT (e.pharmacy = 'DIP' AND coalesce(e.transfer_to, '') = 'OPT') AS is_transfer
FROM clean_events e
