-- uses: signals_base
SELECT s.market, p.profile, s.trade_date, s.held, s.held * p.ratio AS exposure FROM sig s CROSS JOIN risk_profiles p
