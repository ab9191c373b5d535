-- Stored bars of the default lookback: dated after 2025-01-02 minus 500 days and not after 2025-01-02 (DuckDB).
WITH raw_index_bars AS (SELECT * FROM index_bars WHERE try_strptime(td, '%Y%m%d')::DATE > DATE '2025-01-02' - INTERVAL 500 DAY AND try_strptime(td, '%Y%m%d')::DATE <= DATE '2025-01-02'),
raw_asset_bars AS (SELECT * FROM asset_bars WHERE try_strptime(td, '%Y%m%d')::DATE > DATE '2025-01-02' - INTERVAL 500 DAY AND try_strptime(td, '%Y%m%d')::DATE <= DATE '2025-01-02')
