SELECT * REPLACE (make_timestamp(epoch_us(delivered_at)) AS delivered_at) FROM access_logs WHERE edge_region IS NOT NULL
