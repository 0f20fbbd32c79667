(SELECT max(last_loaded_date) FROM load_marks WHERE feed_name = 'wholesale_daily')
