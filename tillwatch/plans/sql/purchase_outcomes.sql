SELECT if(order_type = 'BUY', 'Buy', 'Sub') AS funnel, * EXCLUDE (order_type, in_report)
FROM buy_sub_order_outcomes
