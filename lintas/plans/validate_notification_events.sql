-- Each record with the notification service's rejection reason; field names match ignoring case
-- (the last matching key wins).
WITH {{validated}}
SELECT topic, "partition", "offset", event_id, reject_reason FROM validated
