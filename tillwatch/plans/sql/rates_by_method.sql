SELECT period AS Period, funnel, CC, AP, PP FROM period_rates
