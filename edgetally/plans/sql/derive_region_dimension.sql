SELECT edge_region, $derived_attributes
FROM (SELECT edge_region FROM requests UNION SELECT edge_region FROM site_requests)
