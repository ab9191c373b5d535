-- uses: quotes_base
SELECT DISTINCT ON (feed, seq) market, feed, code, quote_ts, seq, name, open, high, low, close FROM usable
