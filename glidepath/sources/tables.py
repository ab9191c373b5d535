"""Raw input tables and their schemas.

Reads go through ``spark.read`` with an explicit schema, so codes stay text
(leading zeros kept) and Catalyst can push filters and column pruning into
the Parquet scan. Any Spark source works: pass a DataFrame read from JDBC or
another format to the operators instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMAS = {
    "index_bars": "td string, scode string, open_p double, high_p double, low_p double, close_p double",
    "asset_bars": "td string, code string, open_p double, high_p double, low_p double, close_ap double",
    "index_names": "scode string, kn string",
    "asset_names": "code string, kn string",
    "markets": "market string, index_code string, feed_code string",
    "fund_universe": "isin string, code string, label string, sleeve string, market string",
    "risk_profiles": "profile string, ratio double",
    "index_ticks": "seq bigint, rms_dtm string, feed_code string, cur_p double, recv_ts timestamp",
    "asset_ticks": (
        "seq bigint, rms_dtm string, isin string, open_p double, high_p double, low_p double, "
        "cur_p double, recv_ts timestamp"
    ),
    "model_portfolio": "dt string, mp_type string, code string, kn string, rtn_d double, wei_d double",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table from ``<data_dir>/<name>.parquet`` with its declared schema."""
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class RawTables:
    """Lazy DataFrames of every raw input of one data folder."""

    spark: SparkSession
    data_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)


def load_raw(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(spark, data_dir)
