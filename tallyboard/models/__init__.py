"""Sales models for trends, forecasting, pricing, clustering and at-risk accounts.

Order lines are first aggregated into monthly summaries in Spark, and models are fitted to those.
"""
