"""DataFrame transformations that build the reports from the payment log."""
