"""Follow-up analyses of success rates: change detection, root causes and reliability."""
