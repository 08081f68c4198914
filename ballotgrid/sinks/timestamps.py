"""Write the timestamp files that the map uses to show data freshness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from ballotgrid.functions.times import stamp_text
from ballotgrid.sinks.datasets import write_lines

ALL_DEPARTMENTS = "all"
# Name of the directory, next to a round's documents, that holds their last-updated timestamps.
TIMESTAMP = "timestamp"


def write_timestamps(timestamps: DataFrame, path: str) -> None:
    """Write the latest `published_at` per `round_no` and `dept`, and per round under `dept=all`.

    Partitions for departments and rounds not in `timestamps` are left unchanged.
    """
    dept_and_all = explode(array("dept", lit(ALL_DEPARTMENTS))).alias("dept")
    lines = (
        timestamps.where(col("published_at").isNotNull())
        .select("round_no", "published_at", dept_and_all)
        .groupBy("round_no", "dept")
        .agg(stamp_text(F.max("published_at")).alias("value"))
    )
    write_lines(lines, path, ["round_no", "dept"], keep_others=True)
