-- uses: signals_base quotes_base
SELECT market, trade_date, close, 'history' AS source FROM bars UNION ALL SELECT s.market, s.trade_date, s.close, 'snapshot' FROM snap s WHERE s.feed = 'index' AND NOT EXISTS (SELECT 1 FROM bars h WHERE h.market = s.market AND h.trade_date = s.trade_date)
