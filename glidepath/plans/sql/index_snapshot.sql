-- uses: quotes_base
SELECT market, code, quote_ts::DATE AS trade_date, quote_ts, open, high, low, close FROM snap WHERE feed = 'index'
