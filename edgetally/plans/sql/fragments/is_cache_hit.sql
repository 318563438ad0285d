coalesce(upper(trim(cache_status, ' ')) IN ('HIT', 'TCP_HIT', 'TCP_MEM_HIT'), false)
