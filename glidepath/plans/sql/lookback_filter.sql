-- uses:
SELECT * FROM index_bars WHERE try_strptime(td, '%Y%m%d')::DATE > DATE '2025-01-02' - INTERVAL 500 DAY AND try_strptime(td, '%Y%m%d')::DATE <= DATE '2025-01-02'
