SELECT *, DATE '2024-04-12' AS report_date FROM daily_funnel_report
