-- The current actual load of every zone and time.
SELECT * FROM $current_feeds WHERE data_type = 'actual_load'
