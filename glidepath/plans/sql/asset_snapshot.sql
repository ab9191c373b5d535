-- uses: quotes_base
SELECT market, code, name, trade_date, quote_ts, open, high, low, close FROM snap WHERE feed = 'asset'
