"""Payment success monitoring on Spark: compute and grade funnel rates from a shop's payment log."""

__version__ = "0.1.0"
