SELECT Period, COLUMNS('^Buy_(.*)') AS '\1' FROM daily_funnel_report
