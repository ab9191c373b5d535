-- uses: quotes_base
SELECT market, feed, code, trade_date, close FROM snap
