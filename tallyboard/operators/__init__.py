"""Reusable DataFrame transformations for building reports.

Many accept ``by``, the grouping columns that identify a report. If empty, the DataFrame is treated
as a single report; otherwise the same logic runs for every country, account or request at once.
"""
