"""Column expressions for text, dates, money, ratios and deterministic random sampling."""
