SELECT Period, COLUMNS('^TryShip_(.*)') AS '\1' FROM daily_funnel_report
