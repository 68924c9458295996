"""Fixed schemas of the help-desk tables and a reader for a folder of them.

Reading with a declared schema avoids footer sampling and schema merging
across thousands of files, and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from deskline.session import ensure_checkpoint_dir, use_utc

S, L, I, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "raw_tickets": _schema(("id", S), ("queue", S), ("subject", S), ("requestors", S),
                           ("created", S), ("last_updated", S)),
    "ticket_history": _schema(("txn_id", L), ("ticket_id", L), ("created", TS), ("creator", S),
                              ("description", S), ("content", S)),
    "issues": _schema(("issue_key", S), ("project", S), ("component", S), ("issue_type", S),
                      ("summary", S), ("description", S), ("status", S), ("resolution", S),
                      ("reporter", S), ("assignee", S), ("security_level", S),
                      ("labels", T.ArrayType(S)), ("custom_fields", T.MapType(S, S)),
                      ("created", TS), ("updated", TS)),
    "issue_comments": _schema(("comment_id", L), ("issue_key", S), ("created", TS), ("body", S)),
    "directory_users": _schema(("user_id", L), ("name", S), ("projects", T.ArrayType(S))),
    "ticket_records": _schema(("record_id", L),
                              ("pairs", T.ArrayType(_schema(("key", S), ("value", S))))),
    "user_aliases": _schema(("source_name", S), ("target_name", S)),
    "workflow_transitions": _schema(("from_status", S), ("position", I), ("id", S), ("name", S),
                                    ("to_status", S)),
    "resolutions": _schema(("position", I), ("id", S), ("name", S)),
    "feed_marks": _schema(("feed", S), ("batch_id", L), ("mark", TS)),
    "fetched_history": _schema(("entry_id", L), ("ticket_id", L), ("ticket_updated", TS), ("seq", L), ("created", TS),
                               ("creator", S), ("description", S), ("content", S)),
    "template_issues": _schema(("issue_key", S), ("description", S)),
}

def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its fixed schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).issues``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        use_utc(spark)
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``tables_dir`` as a stream.

    The table is one file, several files ``<name>*.parquet`` or a folder of
    part files.  A run takes all files that are new to it in one batch, so the
    result does not depend on how the rows are spread over files.
    """
    use_utc(spark)
    return spark.readStream.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}*.parquet")
