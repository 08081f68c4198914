"""Display labels and colours of parties."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when

from ballotgrid.functions.text import normalize_name
from ballotgrid.model import OTHERS_PARTY

# Legend labels for the "others" bucket of minor parties, and default colours for parties without one.
OTHERS_LABEL = "Otros partidos"
OTHERS_CANDIDATE = "Otros"
LEGEND_GREY = "#b8b8b8"
DETAIL_GREY = "#9E9E9E"


def with_party_labels(df: DataFrame, party_labels: DataFrame) -> DataFrame:
    """Add `party_label`, `candidate`, `color` and `photo`, joining on department and exact party name."""
    is_others = col("party") == OTHERS_PARTY
    has_label = col("party_label").isNotNull()
    return df.join(
        party_labels.where(~is_others), ["dept", "party"], "left"
    ).withColumns(
        {
            "party_label": when(is_others, OTHERS_LABEL).otherwise(
                coalesce("party_label", "party")
            ),
            "candidate": when(
                is_others | has_label, coalesce("candidate", lit(OTHERS_CANDIDATE))
            ).otherwise(""),
            "color": coalesce("color", lit(LEGEND_GREY)),
        }
    )


def with_party_colors(df: DataFrame, party_labels: DataFrame) -> DataFrame:
    """Add one nationwide `color` per normalised party name, taken from the first department that defines one."""
    colors = (
        party_labels.where(col("color").isNotNull())
        .groupBy(normalize_name("party").alias("normalised_party"))
        .agg(min_by("color", struct("dept", "party")).alias("color"))
    )
    normalized = df.withColumn("normalised_party", normalize_name("party"))
    return (
        normalized.join(colors, "normalised_party", "left")
        .drop("normalised_party")
        .fillna({"color": DETAIL_GREY})
    )
