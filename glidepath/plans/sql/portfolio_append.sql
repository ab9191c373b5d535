-- uses: signals_base positions_base
SELECT * FROM model_portfolio UNION ALL SELECT c.dt, c.mp_type, c.code, c.kn, c.rtn_d, c.wei_d FROM pos p JOIN (SELECT market, trade_date FROM (SELECT market, trade_date, row_number() OVER (PARTITION BY market ORDER BY trade_date DESC) AS r FROM cal) WHERE r <= 30) l USING (market, trade_date) JOIN (SELECT 1) ON TRUE CROSS JOIN LATERAL (SELECT strftime(p.trade_date, '%Y%m%d') AS dt, p.profile AS mp_type, p.code, p.name AS kn, p.asset_ret AS rtn_d, p.weight AS wei_d) c
