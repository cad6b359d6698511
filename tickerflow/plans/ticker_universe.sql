-- Distinct tracked symbols.
SELECT DISTINCT ticker FROM tickers
