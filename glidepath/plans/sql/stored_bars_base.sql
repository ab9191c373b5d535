-- The stored bars alone, shadowing index_bars and asset_bars for the preludes that follow (DuckDB).
WITH index_bars AS (SELECT * FROM raw_index_bars),
asset_bars AS (SELECT * FROM raw_asset_bars)
