SELECT Period, COLUMNS('^Sub_(.*)') AS '\1' FROM daily_funnel_report
