"""Column -> Column functions: dates, money, text, JSON, tiers and privacy."""
