"""Main text extraction from web pages, using a decision tree to classify each block.

See Kohlschütter, Fankhauser and Nejdl, "Boilerplate Detection using Shallow Text Features" (WSDM 2010). The features
are the word count and link density of a block and its two neighbours, plus four markup features. The tree is trained
with MLlib and applied as a column expression over each page's array of blocks, so pages are never shuffled.
"""

from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    get,
    inline,
    lit,
    make_valid_utf8,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from marquee.llm.frames import wrap_rows, unwrap_rows
from marquee.llm.html_blocks import Block, parse_page_blocks
from marquee.session import create_local_df
from marquee.store.scratch import ScratchSpace

_BLOCK_TYPES = (
    pa.string(),
    pa.int32(),
    pa.float64(),
    pa.int32(),
    pa.bool_(),
    pa.bool_(),
    pa.int32(),
)
_BLOCK_SCHEMA = "text string, words int, link_density double, heading int, furniture boolean, article boolean, column int"
_NEIGHBOUR_OFFSETS = {"previous": -1, "next": 1}
FEATURES = (
    *Block._fields[1:],
    *(
        f"{side}_{name}"
        for side in _NEIGHBOUR_OFFSETS
        for name in ("words", "link_density")
    ),
)
_SAMPLE_PAGE_START = "<!DOCTYPE html>"
_SAMPLE_MAIN_MARK = "¶"


class Split(NamedTuple):
    """An internal decision tree node. Leaves are True for main text and False for boilerplate."""

    feature: str
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def _extract_blocks(html: Column) -> Column:
    @arrow_udf(f"array<struct<{_BLOCK_SCHEMA}>>")
    def parse_blocks_udf(pages: pa.Array) -> pa.Array:
        arrow_type = pa.list_(
            pa.struct(list(zip(Block._fields, _BLOCK_TYPES, strict=True)))
        )
        return pa.array(
            [parse_page_blocks(page.as_py() or "") for page in pages], arrow_type
        )

    return parse_blocks_udf(make_valid_utf8(html.cast("string")))


def _build_block_features(block: Column, index: Column) -> dict[str, Column]:
    """Build the feature columns for the block at ``index`` in ``blocks``. A missing neighbour's features are 0."""
    features = {name: block[name] for name in Block._fields[1:]}
    for side, offset in _NEIGHBOUR_OFFSETS.items():
        features |= {
            f"{side}_{name}": get("blocks", index + offset)[name]
            for name in ("words", "link_density")
        }
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }


def build_block_table(pages_df: DataFrame, html: str = "html") -> DataFrame:
    """Return one row per block for labelling: ``position``, ``text``, ``FEATURES`` and the page's non-HTML columns."""

    def build_block_struct(block: Column, index: Column) -> Column:
        fields = {
            "position": index,
            "text": block["text"],
            **_build_block_features(block, index),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    df = wrap_rows(pages_df, blocks=_extract_blocks(col(html))).select(
        "*", transform("blocks", build_block_struct).alias("described")
    )
    return unwrap_rows(
        df.select("*", inline("described")), "position", "text", *FEATURES
    ).drop(html)


def load_sample_blocks(spark: SparkSession) -> DataFrame:
    """Load the labelled blocks bundled with the library, taken from a few hand-written pages in common layouts."""
    pages = (
        files(__package__)
        .joinpath("labelled_pages.html")
        .read_text(encoding="utf-8")
        .split(_SAMPLE_PAGE_START)
    )
    pages_df = create_local_df(
        spark,
        StructType().add("page", "integer").add("html", "string"),
        list(enumerate(pages)),
    )
    return build_block_table(pages_df.coalesce(1)).withColumn(
        "is_main", col("text").startswith(_SAMPLE_MAIN_MARK)
    )


def train_block_tree(
    labelled_df: DataFrame, max_depth: int = 8, max_blocks: int = 100_000
) -> Split | bool:
    """Fit a decision tree to rows from ``build_block_table`` labelled with a boolean ``is_main``.

    At most ``max_blocks`` rows are sampled by hash. Rows with a null label or feature are dropped, and a
    ``ValueError`` is raised if none remain.
    """
    spark = labelled_df.sparkSession
    sample_df = (
        labelled_df.dropna(subset=[*FEATURES, "is_main"])
        .orderBy(xxhash64("text", *FEATURES))
        .limit(max_blocks)
    )
    with ScratchSpace(spark) as scratch:
        training_df = scratch.keep(
            sample_df.select(*FEATURES, col("is_main").cast("double").alias("label"))
        )
        if training_df.isEmpty():
            raise ValueError("there are no labelled blocks")
        vectors_df = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(training_df)
        model_path = scratch.path()
        DecisionTreeClassifier(
            maxDepth=max_depth, maxBins=64, impurity="entropy", seed=0
        ).fit(vectors_df).save(model_path)
        nodes = {
            node.id: node for node in spark.read.parquet(f"{model_path}/data").collect()
        }

    def build_subtree(node_id: int) -> Split | bool:
        node = nodes[node_id]
        if node.leftChild < 0:
            return bool(node.prediction)
        split_condition = (
            FEATURES[node.split.featureIndex],
            node.split.leftCategoriesOrThreshold[0],
        )
        return Split(
            *split_condition,
            build_subtree(node.leftChild),
            build_subtree(node.rightChild),
        )

    return build_subtree(0)


def _compile_tree(tree: Split | bool, features: dict[str, Column]) -> Column:
    if not isinstance(tree, Split):
        return lit(tree)
    left_expr = _compile_tree(tree.at_most, features)
    right_expr = _compile_tree(tree.above, features)
    return when(features[tree.feature] <= tree.threshold, left_expr).otherwise(
        right_expr
    )


def extract_main_text(
    pages_df: DataFrame, tree: Split | bool, html: str = "html", separator: str = " "
) -> DataFrame:
    """Add a ``text`` column that concatenates all blocks classified as main text, in page order.

    The text is empty if no block qualifies, as with null or empty HTML. Malformed UTF-8 is replaced with U+FFFD. Pages
    are processed independently, so duplicate rows get identical text and empty input produces empty output.
    """
    main_blocks = F.filter(
        "blocks",
        lambda block, index: _compile_tree(tree, _build_block_features(block, index)),
    )
    df = wrap_rows(pages_df, blocks=_extract_blocks(col(html)))
    return unwrap_rows(
        df.withColumn("text", array_join(main_blocks["text"], separator)), "text"
    )
