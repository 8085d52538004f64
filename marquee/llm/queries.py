"""Predefined corpus queries: functions of ``(spark, data_dir)`` that apply one operator to a whole input table.

Queries read ``documents``, ``pages`` or ``embeddings`` from ``<data_dir>/<name>.parquet`` and load vocabularies from
``TOKENIZER_DIR``. Queries that write data use a new folder under ``spark.checkpoint.dir`` and return a digest of the
data read back. The SQL constants are DuckDB reference queries that tests use to check what SQL can express.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    sha2,
)

from marquee.llm.byte_bpe import ByteBpe
from marquee.llm.frames import text_digest
from marquee.llm.jaccard import JaccardJoin
from marquee.llm.language import identify_language, train_language_model
from marquee.llm.main_text import (
    extract_main_text,
    load_sample_blocks,
    train_block_tree,
)
from marquee.llm.packing import pack_documents
from marquee.llm.quality import QualityRules
from marquee.llm.sharding import (
    read_shards,
    build_uniform_tree,
    select_shard,
    write_shards,
)
from marquee.llm.token_files import read_token_files, write_token_files
from marquee.llm.tokenizing import ids_to_bytes, token_count, get_vocabulary_path
from marquee.llm.top_k import quantise_vector, top_k_search
from marquee.llm.url_filter import (
    ALLOW,
    BLOCK,
    extract_declared_links,
    filter_urls,
    build_rule_table,
)
from marquee.store.scratch import new_scratch_path

TOKENIZER, END_ID = "byte_bpe_50k.json", 2
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SEQUENCE_TOKENS = 2048
SHARDS = 8
VECTOR_SCALE, QUERY_EVERY, NEIGHBOURS = 256, 50, 5
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet input table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% split marked ``held_out``."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = train_language_model(documents_df.filter("NOT held_out"))
    return identify_language(documents_df.drop("lang"), model).drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of matches with a similarity of at least 0.8."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's offset, length and checksum."""
    folder = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        folder,
        get_vocabulary_path(TOKENIZER),
        END_ID,
    )
    checksum = crc32(ids_to_bytes(col("ids"))).alias("ids_crc32")
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to 2 regions x 2 racks x 2 shards and return assignments before and after adding a ninth."""
    folder = new_scratch_path(spark, "shards")
    write_shards(
        read_table(spark, data_dir, "documents"), folder, build_uniform_tree(SHARDS)
    )
    text = coalesce(col("text").cast("string"), lit(""))
    return read_shards(spark, folder).select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        select_shard(col("doc_id"), build_uniform_tree(SHARDS + 1)).alias(
            "grown_shard"
        ),
        "location",
    )


def pack_texts(documents_df: DataFrame) -> DataFrame:
    """Pack documents by token count, including the end token, with no duplicate source or text in a sequence."""
    text = col("text").cast("string")
    n_tokens = (
        token_count(documents_df.sparkSession, get_vocabulary_path(TOKENIZER), text) + 1
    )
    conflict_keys = col("source").cast("string"), F.hex(text_digest(text)).alias(
        "cluster"
    )
    return pack_documents(
        documents_df.select("doc_id", n_tokens.alias("n_tokens"), *conflict_keys),
        SEQUENCE_TOKENS,
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed sequence and offset of every document chunk."""
    return pack_texts(read_table(spark, data_dir, "documents"))


BASE_QUALITY_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER five AS words FROM places
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(words) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(lines.n, 0) AS n_dup_lines,
    coalesce(covered.n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN lines USING (doc_id)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its language and source's estimate."""
    return QualityRules().judge(read_table(spark, data_dir, "documents"), "doc_id")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a decision tree trained on the bundled labelled pages."""
    texts_df = extract_main_text(
        read_table(spark, data_dir, "pages"),
        train_block_tree(load_sample_blocks(spark)),
    )
    return texts_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


NEAREST_VECTORS_SQL = f"""
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor({VECTOR_SCALE} * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, r.vec_id, list_dot_product(q.vector, r.vector)::BIGINT AS score
    FROM usable q JOIN usable r ON q.vec_id != r.vec_id WHERE q.vec_id % {QUERY_EVERY} = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= {NEIGHBOURS}
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding, by inner product after quantisation."""
    vector = quantise_vector(col("embedding"), VECTOR_SCALE).alias("vector")
    vectors_df = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k_search(
        vectors_df, vectors_df.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


LONGEST_URL_RULES_SQL = f"""
WITH rules AS (
    SELECT rule, split_part(rule, '/', 1) AS domain, rule[strpos(rule, '/'):] AS prefix
    FROM unnest({list(URL_RULES)}) AS given(rule)
), parts AS (
    SELECT page_id, coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 2), '') AS path,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, arg_max(rule, length(rule)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix) GROUP BY ALL
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, based on the rules matching its URL or the aliases that pages declare."""
    pages_df = read_table(spark, data_dir, "pages")
    return filter_urls(
        pages_df.select("page_id", "url"),
        build_rule_table(spark, URL_RULES),
        extract_declared_links(pages_df),
    ).drop("url")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded bytes."""
    round_trip = (
        ByteBpe(spark, get_vocabulary_path(RANK_FILE))
        .round_trip(col("text"))
        .alias("trip")
    )
    round_trip_df = read_table(spark, data_dir, "documents").select(
        "doc_id", round_trip
    )
    return round_trip_df.select(
        "doc_id",
        expr("octet_length(trip.ids) div 4").alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )
