SELECT period AS Period, funnel, Total, Overall FROM period_rates
