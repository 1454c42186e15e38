"""Market analytics beyond the gold tables: histories, returns, indicators and market views."""
