"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    floor,
    get,
    lit,
    log2,
    octet_length,
    row_number,
    try_divide,
    when,
)

from marquee.llm import ppm
from marquee.llm.batches import WorkerCachedModel, flatten_bytes, build_list_column
from marquee.llm.frames import wrap_rows, unwrap_rows, deterministic_uniform
from marquee.store.scratch import ScratchSpace

UNDETERMINED = "und"
_RAW_BITS_PER_BYTE = 8
# Texts are bucketed into log-scale sampling levels. Dropping this many levels halves the sample.
_LEVELS_PER_HALVING = 16


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-grams of up to ``order + 1`` bytes and their counts, sorted by language."""

    order: int
    counts: dict[str, tuple[np.ndarray, np.ndarray]]


def _sample_training_texts(
    labelled_df: DataFrame, sample_bytes: int, max_languages: int, scratch: ScratchSpace
) -> DataFrame:
    bucketed_df = labelled_df.withColumn(
        "level", floor(log2(deterministic_uniform(col("text"))) * _LEVELS_PER_HALVING)
    )
    level_window = Window.partitionBy("lang").orderBy("level")
    level_sizes_df = bucketed_df.groupBy("lang", "level").agg(
        F.sum(octet_length("text")).alias("bytes")
    )
    in_sample = (F.sum("bytes").over(level_window) <= sample_bytes) | (
        row_number().over(level_window) == 1
    )
    cutoffs_df = scratch.keep(
        level_sizes_df.withColumn("fits", in_sample)
        .filter("fits")
        .groupBy("lang")
        .agg(F.max("level").alias("last"))
    )
    if cutoffs_df.count() > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    return (
        bucketed_df.join(broadcast(cutoffs_df), "lang")
        .filter("level <= last")
        .select("lang", "text")
        .distinct()
    )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for _, window in ppm.iter_ngram_windows(*flatten_bytes(texts), order):
                ngrams, counts = np.unique(window, return_counts=True)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )


def train_language_model(
    labelled_df: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    order: int = 4,
    sample_bytes: int = 4 << 20,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model by counting n-grams with up to ``order`` bytes of context in a sample of each language.

    Whole texts are sampled by hash, up to ``sample_bytes`` per language. The first sampling level is always included,
    even if it exceeds that budget. Together, ``sample_bytes`` and ``max_languages`` bound the model size; training
    fails if there are more languages. Sampled texts are deduplicated. Rows with a null label or a null or empty text
    are ignored, and if no rows remain the model has no languages.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"order must be between 0 and {ppm.MAX_ORDER}")
    texts_df = labelled_df.select(
        col(lang).cast("string").alias("lang"), col(text).cast("string").alias("text")
    )
    with ScratchSpace(labelled_df.sparkSession) as scratch:
        counts = (
            _sample_training_texts(
                texts_df.filter("lang IS NOT NULL AND text != ''"),
                sample_bytes,
                max_languages,
                scratch,
            )
            .mapInArrow(
                partial(_count_ngrams, order), "lang string, gram long, count long"
            )
            .groupBy("lang", "gram")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
    counts_by_lang = {
        name: counts.filter(pc.field("lang") == name)
        for name in sorted(counts["lang"].unique().to_pylist())
    }
    return LanguageModel(
        order,
        {
            name: (table["gram"].to_numpy(), table["count"].to_numpy())
            for name, table in counts_by_lang.items()
        },
    )


def _build_context_trees(
    counts: list[tuple[np.ndarray, np.ndarray]], order: int
) -> list[ppm.ContextTree]:
    return [
        ppm.ContextTree(ngrams, occurrences, order) for ngrams, occurrences in counts
    ]


def compute_code_lengths(
    spark: SparkSession, model: LanguageModel, text: Column
) -> Column:
    """Return the text's code length in bits for each language, in model order. A null text has length 0."""
    order = model.order
    trees = WorkerCachedModel(
        spark, _build_context_trees, list(model.counts.values()), order
    )

    @arrow_udf("array<double>")
    def code_lengths_udf(texts: pa.Array) -> pa.Array:
        return build_list_column(
            list(ppm.code_lengths(trees.get(), *flatten_bytes(texts), order)),
            np.float64,
        )

    return code_lengths_udf(text)


def identify_language(
    documents_df: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    min_score: float = 0.65,
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``bits_per_byte`` and ``accepted`` to each row, based only on its full text.

    ``score`` is the posterior probability of the predicted language under a uniform prior. Ties are broken by language
    name. A text is accepted if it scores at least ``min_score`` and compresses below its raw size, which excludes
    scripts unseen in training. A text that is null or has no letters is labelled ``und``, scores 0 and is rejected.
    A model with no languages labels every text ``und`` but accepts those with letters, having no basis to reject them.
    No shuffle is required. Duplicate rows get identical results, and empty input produces empty output.
    """
    df = wrap_rows(documents_df, text=col(text).cast("string"))
    df = df.withColumn(
        "bits", compute_code_lengths(documents_df.sparkSession, model, col("text"))
    )
    has_letter = coalesce(col("text").rlike(r"\p{L}"), lit(False))
    df = df.withColumns(
        {"has_letter": has_letter, "fewest": when(has_letter, array_min("bits"))}
    )

    min_bits = col("fewest")
    languages = lit(list(model.counts)).cast("array<string>")
    normaliser = aggregate(
        "bits", lit(0.0), lambda acc, bits: acc + F.pow(2.0, min_bits - bits)
    )
    predicted_lang = get(languages, array_position("bits", min_bits).cast("int") - 1)
    result_columns = {
        "lang_pred": coalesce(predicted_lang, lit(UNDETERMINED)),
        "score": when(min_bits.isNotNull(), 1 / normaliser).otherwise(0.0),
        "bits_per_byte": try_divide(min_bits, octet_length("text")),
    }
    is_low_confidence = (col("score") < min_score) | (
        col("bits_per_byte") >= _RAW_BITS_PER_BYTE
    )
    is_accepted = col("has_letter") & (min_bits.isNull() | ~is_low_confidence)
    return unwrap_rows(
        df.withColumns(result_columns).withColumn("accepted", is_accepted),
        *result_columns,
        "accepted",
    )
