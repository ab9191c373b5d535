-- uses: signals_base positions_base
SELECT w.*, f.exposure, f.portfolio_ret, f.growth, f.benchmark_growth FROM (SELECT p.market, p.profile, p.trade_date, max(CASE WHEN u.slot = 'equity_1' THEN p.asset_ret END) AS r_equity_1, max(CASE WHEN u.slot = 'equity_2' THEN p.asset_ret END) AS r_equity_2, max(CASE WHEN u.slot = 'equity_3' THEN p.asset_ret END) AS r_equity_3, max(CASE WHEN u.slot = 'bond_1' THEN p.asset_ret END) AS r_bond_1, max(CASE WHEN u.slot = 'bond_2' THEN p.asset_ret END) AS r_bond_2, max(CASE WHEN u.slot = 'bond_3' THEN p.asset_ret END) AS r_bond_3, max(CASE WHEN u.slot = 'equity_1' THEN p.weight END) AS w_equity_1, max(CASE WHEN u.slot = 'equity_2' THEN p.weight END) AS w_equity_2, max(CASE WHEN u.slot = 'equity_3' THEN p.weight END) AS w_equity_3, max(CASE WHEN u.slot = 'bond_1' THEN p.weight END) AS w_bond_1, max(CASE WHEN u.slot = 'bond_2' THEN p.weight END) AS w_bond_2, max(CASE WHEN u.slot = 'bond_3' THEN p.weight END) AS w_bond_3 FROM pos p JOIN (SELECT market, code, sleeve || '_' || row_number() OVER (PARTITION BY market, sleeve ORDER BY code) AS slot FROM fund_universe) u ON u.market = p.market AND u.code = p.code GROUP BY p.market, p.profile, p.trade_date) w JOIN perf f USING (market, profile, trade_date)
