"""Recurring sales reports on Spark: rankings, trends, scorecards and the jobs that feed them."""
