-- All stored bars, as the history a snapshot extends (DuckDB).
WITH raw_index_bars AS (SELECT * FROM index_bars),
raw_asset_bars AS (SELECT * FROM asset_bars)
