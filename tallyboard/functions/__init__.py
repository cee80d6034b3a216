"""Column expressions for money, dates, regions and display formatting."""
