-- uses:
SELECT * FROM (SELECT 'index' AS "table", b.scode AS code, b.td, CASE WHEN try_strptime(b.td, '%Y%m%d') IS NULL THEN 'bad_date' WHEN n.scode IS NULL THEN 'no_master' WHEN b.close_p IS NULL THEN 'missing_close' WHEN (b.close_p::VARCHAR IN ('nan', '-nan')) THEN 'nan_close' WHEN b.close_p <= 0 THEN 'nonpositive_close' END AS reason, count(*)::BIGINT AS copies FROM index_bars b LEFT JOIN (SELECT DISTINCT scode FROM index_names) n ON n.scode = b.scode GROUP BY ALL UNION ALL SELECT 'asset', b.code, b.td, CASE WHEN try_strptime(b.td, '%Y%m%d') IS NULL THEN 'bad_date' WHEN n.code IS NULL THEN 'no_master' WHEN b.close_ap IS NULL THEN 'missing_close' WHEN (b.close_ap::VARCHAR IN ('nan', '-nan')) THEN 'nan_close' WHEN b.close_ap <= 0 THEN 'nonpositive_close' END, count(*)::BIGINT FROM asset_bars b LEFT JOIN (SELECT DISTINCT code FROM asset_names) n ON n.code = b.code GROUP BY ALL) WHERE reason IS NOT NULL
