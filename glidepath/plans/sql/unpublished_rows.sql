-- uses: signals_base positions_base
SELECT dt, mp_type, code FROM cand ANTI JOIN model_portfolio USING (dt, mp_type, code)
