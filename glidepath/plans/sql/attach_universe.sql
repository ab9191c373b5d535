-- uses:
SELECT DISTINCT u.market, u.code, try_strptime(b.td, '%Y%m%d')::DATE AS trade_date, u.label, u.sleeve, CASE WHEN (b.close_ap::VARCHAR IN ('nan', '-nan')) OR b.close_ap <= 0 THEN NULL ELSE b.close_ap END AS close FROM asset_bars b JOIN fund_universe u ON u.code = 'A' || b.code WHERE try_strptime(b.td, '%Y%m%d') IS NOT NULL
