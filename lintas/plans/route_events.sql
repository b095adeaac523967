-- Well-formed records of the three topics that name a waybill, tagged by topic.
WITH {{event_log}}
SELECT topic, "partition", "offset", route, waybill AS awb FROM named WHERE NOT malformed AND waybill IS NOT NULL
