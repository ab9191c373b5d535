-- uses: signals_base positions_base
SELECT p.profile, count(c.mp_type)::BIGINT AS inserted FROM risk_profiles p LEFT JOIN (SELECT * FROM cand ANTI JOIN model_portfolio USING (dt, mp_type, code)) c ON c.mp_type = p.profile GROUP BY p.profile
