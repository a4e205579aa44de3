"""Column expressions for amounts, labels, dates, CSV text and exchange-rate quotes."""
