-- uses: history_bars_base snapshot_bars_base signals_base positions_base
SELECT * FROM cand ANTI JOIN model_portfolio USING (dt, mp_type, code)
