-- uses:
SELECT DISTINCT b.td, b.code, n.kn AS name, b.open_p, b.high_p, b.low_p, b.close_ap FROM asset_bars b JOIN asset_names n ON n.code = b.code
