SELECT range_id, start_ip AS start, end_ip AS "end" FROM ip_ranges
