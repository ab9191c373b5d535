-- uses:
SELECT kind, code, trade_date, coalesce(f / lag(f) OVER (PARTITION BY kind, code ORDER BY trade_date) - 1e0, 0e0) AS ret FROM (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY kind, code ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f FROM (SELECT DISTINCT 'index' AS kind, scode AS code, try_strptime(td, '%Y%m%d')::DATE AS trade_date, CASE WHEN (close_p::VARCHAR IN ('nan', '-nan')) OR close_p <= 0 THEN NULL ELSE close_p END AS close FROM index_bars WHERE scode IS NOT NULL AND try_strptime(td, '%Y%m%d') IS NOT NULL UNION ALL SELECT DISTINCT 'asset', code, try_strptime(td, '%Y%m%d')::DATE, CASE WHEN (close_ap::VARCHAR IN ('nan', '-nan')) OR close_ap <= 0 THEN NULL ELSE close_ap END FROM asset_bars WHERE code IS NOT NULL AND try_strptime(td, '%Y%m%d') IS NOT NULL))
