"""General reshaping: unpivoting, deduplicating by key and cross joining with a dimension."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    lit,
    min_by,
    struct,
)

from ballotgrid.functions.columns import ColumnOrName, record
from ballotgrid.functions.numbers import whole_number
from ballotgrid.model import ADMIN_HEADERS


def distinct_before_aggregate(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct values of `columns`, as a cheap pre-aggregation before a string min or max.

    Spark computes those with a sort-based aggregate, and would optimize away a plain `distinct` as redundant.
    """
    return df.groupBy(*columns).count().where("count > 0").drop("count")


def deduplicate_by_priority(
    df: DataFrame, group_cols: Sequence[str], priority: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row of each group, in ascending order of `priority`."""
    payload = struct(*(name for name in df.columns if name not in group_cols))
    return (
        df.groupBy(*group_cols)
        .agg(min_by(payload, struct(*priority)).alias("best"))
        .select(*group_cols, "best.*")
    )


def cross_join_dimension(
    df: DataFrame, dimension: DataFrame, col_name: str
) -> DataFrame:
    """Repeat every row for each distinct `col_name` value in a small dimension, such as departments or contests."""
    values = dimension.select(col_name).distinct().agg(collect_list(col_name)).scalar()
    return df.withColumn(col_name, values).withColumn(col_name, explode(col_name))


def union_wide_tables(*dfs: DataFrame) -> DataFrame:
    """Union wide tables by column name. Missing party columns are null, and columns keep their first-seen order."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_parties(
    wide_df: DataFrame,
    id_mapping: Mapping[str, str] = ADMIN_HEADERS,
    keep_nulls: bool = True,
) -> DataFrame:
    """Unpivot a table with one column per party into `party`, `party_ord` and `votes`.

    Columns found in `id_mapping` are kept and renamed. Every other column is treated as a party.
    """

    def quoted_col(name: str) -> Column:
        return col("`" + name.replace("`", "``") + "`")

    parties = [name for name in wide_df.columns if name not in id_mapping]
    if not parties:
        raise ValueError("the table has no party columns")
    id_cols = [
        quoted_col(name).alias(id_mapping[name])
        for name in wide_df.columns
        if name in id_mapping
    ]
    party_structs = [
        record(
            {
                "party": lit(party),
                "party_ord": lit(index),
                "votes": whole_number(quoted_col(party).cast("string")),
            }
        )
        for index, party in enumerate(parties)
    ]
    long_df = wide_df.select(*id_cols, inline(array(*party_structs)))
    return long_df if keep_nulls else long_df.where(col("votes").isNotNull())
