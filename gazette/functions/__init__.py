"""Column expressions for text, dates, URLs, CSV fields, JSON and XML markup."""
