SELECT * EXCLUDE (time_group, amount), time_group, amount FROM scope
