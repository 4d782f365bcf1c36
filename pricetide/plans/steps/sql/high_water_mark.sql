SELECT max(seen_at) AS high_water_mark FROM stored
