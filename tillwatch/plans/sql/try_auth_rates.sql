SELECT Period, COLUMNS('^TryAuth_(.*)') AS '\1' FROM daily_funnel_report
