-- uses: quotes_base
SELECT market, feed, code, quote_ts, seq, close FROM snap
