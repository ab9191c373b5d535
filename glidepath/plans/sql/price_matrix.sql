-- uses: signals_base positions_base
SELECT market, trade_date, max(CASE WHEN slot = 'equity_1' THEN close END) AS equity_1, max(CASE WHEN slot = 'equity_2' THEN close END) AS equity_2, max(CASE WHEN slot = 'equity_3' THEN close END) AS equity_3, max(CASE WHEN slot = 'bond_1' THEN close END) AS bond_1, max(CASE WHEN slot = 'bond_2' THEN close END) AS bond_2, max(CASE WHEN slot = 'bond_3' THEN close END) AS bond_3 FROM (SELECT d.*, d.sleeve || '_' || row_number() OVER (PARTITION BY d.market, d.sleeve, d.trade_date ORDER BY d.code) AS slot FROM dense d) GROUP BY market, trade_date
