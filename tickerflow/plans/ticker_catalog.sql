-- Every tickers row with its display label, sorted by ticker then name.
SELECT ticker, name, name || ' (' || ticker || ')' AS label FROM tickers ORDER BY ticker, name
