"""Reading the input tables of a folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Reads are
lazy; callers select the columns they need, so Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CARD_TXNS = "card_txns"
UPLOAD_LINES = "upload_lines"
TXN_MESSAGES = "txn_messages"
API_REQUESTS = "api_requests"
MODEL_RUNS = "model_runs"
MODEL_TERMS = "model_terms"
DRIFT_BASELINES = "drift_baselines"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A path a file stream source accepts for the table: a glob that matches the
    table itself, whether it is one file or a folder of files."""
    path = table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def stream_path(self, name: str) -> str:
        return stream_path(self.folder, name)

    @property
    def card_txns(self) -> DataFrame:
        return self.read(CARD_TXNS)

    @property
    def upload_lines(self) -> DataFrame:
        return self.read(UPLOAD_LINES)

    @property
    def txn_messages(self) -> DataFrame:
        return self.read(TXN_MESSAGES)

    @property
    def api_requests(self) -> DataFrame:
        return self.read(API_REQUESTS)

    @property
    def model_runs(self) -> DataFrame:
        return self.read(MODEL_RUNS)

    @property
    def model_terms(self) -> DataFrame:
        # Repeated (run_id, term) rows are copies.
        return self.read(MODEL_TERMS).dropDuplicates(["run_id", "term"])

    @property
    def drift_baselines(self) -> DataFrame:
        # Repeated (job_id, feature) rows are copies.
        return self.read(DRIFT_BASELINES).dropDuplicates(["job_id", "feature"])
