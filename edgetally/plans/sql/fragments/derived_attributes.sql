CASE WHEN contains(edge_region, 'us-') THEN 'primary' ELSE 'secondary' END AS region_tier,
    coalesce(array_to_string(list_transform(
        regexp_extract_all(replace(edge_region, '-', ' '), '[\p{Ll}\p{Lu}\p{Lt}]+|[^\p{Ll}\p{Lu}\p{Lt}]+'),
        lambda word: upper(word[1]) || lower(word[2:])
    ), ''), '') AS region_display_name
