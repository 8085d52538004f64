"""Record linkage for films registered under multiple codes."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, pandas_udf, trim

from marquee.functions.labels import FILM_KEY, LABEL_COLUMNS, LABELS, decode_letter
from marquee.operators.components import find_component_roots
from marquee.operators.skew import with_group_aggregates
from marquee.schemas import STRING
from marquee.store.scratch import ScratchSpace, keep


def _normalise_titles(titles: pd.Series) -> pd.Series:
    return titles.map(
        lambda title: unicodedata.normalize("NFC", title).lower().strip(" "),
        na_action="ignore",
    )


def normalise_title(title_col: str) -> Column:
    """Normalise a title to NFC, lowercase it and trim spaces. Uses a UDF, as Spark lacks Unicode normalisation."""
    return pandas_udf(_normalise_titles, STRING)(title_col)


def link_film_codes(raw: DataFrame) -> DataFrame:
    """Return every film code with its group's minimum code, size and earliest labels.

    Two codes are linked if they ever share an opening date and a title, and each group is a connected component
    of these links. Matching codes are linked to their minimum code rather than pairwise, so even a very common
    title adds only one link per code.
    """
    labels_by_alias = {f"_{label.short}": label for label in LABELS}
    registrations = keep(
        raw.where(trim(FILM_KEY) != "")
        .groupBy(FILM_KEY, "open_dt", "movie_nm")
        .agg(
            *(
                F.min(label.claim()).alias(name)
                for name, label in labels_by_alias.items()
            )
        )
    )
    match_keys = registrations.where(
        col("open_dt").isNotNull() & (trim("movie_nm") != "")
    )
    match_keys = match_keys.select(
        FILM_KEY, "open_dt", normalise_title("movie_nm").alias("title")
    )
    with ScratchSpace(raw.sparkSession) as scratch:
        links = with_group_aggregates(
            scratch.keep(match_keys), ["open_dt", "title"], least=F.min(FILM_KEY)
        )
        roots = find_component_roots(links, FILM_KEY, "least").withColumnRenamed(
            "node", FILM_KEY
        )

    codes = registrations.groupBy(FILM_KEY).agg(
        *(F.min(name).alias(name) for name in labels_by_alias)
    )
    grouped = keep(
        codes.join(roots, FILM_KEY, "left").withColumn(
            "group_cd", coalesce("root", FILM_KEY)
        )
    )
    earliest_labels = {
        label.column: F.min(name) for name, label in labels_by_alias.items()
    }
    enriched = with_group_aggregates(
        grouped, ["group_cd"], codes=count("*"), **earliest_labels
    )
    return enriched.select(
        FILM_KEY,
        "group_cd",
        "codes",
        *(decode_letter(name).alias(name) for name in LABEL_COLUMNS),
    )
