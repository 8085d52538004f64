"""Build packed training sequences from raw documents: quality filter, language filter, deduplication, packing.

Each stage processes the full output of the previous one and is written to Parquet before the next stage reads it. The
first three stages only filter rows and preserve all input columns. Every stage accepts an empty table.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marquee.llm.frames import wrap_rows, unwrap_rows
from marquee.llm.jaccard import JaccardJoin
from marquee.llm.language import identify_language, train_language_model
from marquee.llm.quality import QualityRules
from marquee.llm.queries import pack_texts, read_table
from marquee.session import build_session
from marquee.store.scratch import keep, remove_persistent_scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, very short and repetitive texts, and outliers within each language and source."""
    return QualityRules().filter(docs)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that have no letters or cannot be confidently classified as one of the languages in ``lang``.

    Filtering uses the predicted language, not the document's own label, which may be null or wrong.
    """
    predictions_df = identify_language(
        wrap_rows(docs, text=col("text")), train_language_model(docs)
    )
    return unwrap_rows(predictions_df.filter("accepted"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of exact or near duplicates. Null texts never match."""
    return JaccardJoin().deduplicate(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a sequence and offset. A null or empty text yields only the end-of-text token."""
    return pack_texts(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("language_id", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take ``documents`` in the folder ``sf_dir`` through all stages, each stored under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("out", help="new folder for the placement of every piece")
    args = parser.parse_args()
    try:
        run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.out)
    finally:
        remove_persistent_scratch()


if __name__ == "__main__":
    main()
