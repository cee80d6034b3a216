"""Example queries that apply each building block to the full fact table, as report templates."""
