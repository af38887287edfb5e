FROM (VALUES (209, 'Import SP2 Dispense File'),
             (210, 'Import SP2 Status File'),
             (314, 'Import SP2 NonComm Dispense File')) AS renamed(feed_id, public_name)
