-- Fund calendar, fund returns and per-profile positions (DuckDB); follows signals_base.
, uni AS (
    SELECT market, code, label AS name, sleeve, count(*) OVER (PARTITION BY market, sleeve) AS funds
    FROM fund_universe
),
fb AS (
    SELECT DISTINCT
        u.market,
        u.code,
        try_strptime(a.td, '%Y%m%d')::DATE AS trade_date,
        CASE WHEN (a.close_ap::VARCHAR IN ('nan', '-nan')) OR a.close_ap <= 0 THEN NULL ELSE a.close_ap END AS close
    FROM asset_bars a
    JOIN fund_universe u ON u.code = 'A' || a.code
    WHERE a.code IS NOT NULL AND try_strptime(a.td, '%Y%m%d') IS NOT NULL
),
cal AS (SELECT DISTINCT market, trade_date FROM fb),
dense AS (
    SELECT c.market, c.trade_date, u.code, u.name, u.sleeve, u.funds, fb.close
    FROM cal c
    JOIN uni u ON u.market = c.market
    LEFT JOIN fb ON fb.market = c.market AND fb.code = u.code AND fb.trade_date = c.trade_date
),
filled AS (
    SELECT *,
        last_value(close IGNORE NULLS) OVER (
            PARTITION BY market, code ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
        ) AS f
    FROM dense
),
rets AS (
    SELECT *, coalesce(f / lag(f) OVER (PARTITION BY market, code ORDER BY trade_date) - 1e0, 0e0) AS asset_ret
    FROM filled
),
pos AS (
    SELECT
        r.market, p.profile, r.trade_date, r.code, r.name, r.sleeve, r.funds, r.asset_ret,
        s.held * p.ratio AS exposure,
        s.benchmark_growth,
        CASE WHEN r.sleeve = 'equity' THEN s.held * p.ratio / r.funds ELSE (1e0 - s.held * p.ratio) / r.funds END
            AS weight
    FROM rets r
    LEFT JOIN sig s ON s.market = r.market AND s.trade_date = r.trade_date
    CROSS JOIN risk_profiles p
),
daily AS (
    SELECT market, profile, trade_date,
        max(exposure) AS exposure,
        coalesce(sum(CASE WHEN sleeve = 'equity' THEN weight * asset_ret END), 0e0)
            + coalesce(sum(CASE WHEN sleeve <> 'equity' THEN weight * asset_ret END), 0e0) AS portfolio_ret,
        max(benchmark_growth) AS benchmark_growth
    FROM pos
    GROUP BY market, profile, trade_date
),
perf AS (
    SELECT market, profile, trade_date, exposure, portfolio_ret,
        product(1e0 + portfolio_ret) OVER (
            PARTITION BY market, profile ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
        ) AS growth,
        benchmark_growth
    FROM daily
),
cand AS (
    SELECT strftime(trade_date, '%Y%m%d') AS dt, profile AS mp_type, code, name AS kn, asset_ret AS rtn_d, weight AS wei_d
    FROM pos
)
