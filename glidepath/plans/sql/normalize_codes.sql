-- uses:
SELECT DISTINCT code AS raw_code, 'A' || code AS code FROM asset_bars WHERE code IS NOT NULL
