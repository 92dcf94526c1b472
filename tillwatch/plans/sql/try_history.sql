SELECT * FROM try_views WHERE NOT dated_only
