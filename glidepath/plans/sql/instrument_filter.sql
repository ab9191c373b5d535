-- uses:
SELECT b.* FROM asset_bars b SEMI JOIN fund_universe u ON u.code = 'A' || b.code
