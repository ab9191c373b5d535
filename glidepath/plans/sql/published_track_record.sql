-- uses: signals_base
, day AS (
    SELECT u.market, p.mp_type, p.dt, count(*) AS funds,
        sum(CASE WHEN isnan(p.wei_d) OR isnan(p.rtn_d) THEN 0e0 ELSE coalesce(p.wei_d * p.rtn_d, 0e0) END) AS portfolio_ret
    FROM model_portfolio p JOIN fund_universe u ON u.code = p.code GROUP BY ALL
)
SELECT d.market, d.mp_type, d.dt, d.funds, d.portfolio_ret,
    (SELECT product(1e0 + e.portfolio_ret) FROM day e WHERE e.market = d.market AND e.mp_type = d.mp_type AND e.dt <= d.dt) AS growth,
    (SELECT CASE WHEN max(strftime(s.trade_date, '%Y%m%d')) = d.dt THEN product(1e0 + s.index_ret) END FROM sig s
     WHERE s.market = d.market AND strftime(s.trade_date, '%Y%m%d') <= d.dt AND strftime(s.trade_date, '%Y%m%d') >=
        (SELECT min(f.dt) FROM day f WHERE f.market = d.market AND f.mp_type = d.mp_type)) AS benchmark_growth
FROM day d
