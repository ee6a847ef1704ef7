"""Text operators with production settings, exposed as functions of ``(spark, data_dir)``.

Results that would reproduce the corpus are reported as digests. The ``*_SQL`` constants are naive
DuckDB reference implementations that tests compare against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from waymark.llm import (
    bpe,
    chat,
    exact_dedup,
    html_extraction,
    line_dedup,
    mixing,
    packing,
    quality,
    sharding,
    simhash,
)
from waymark.llm.columns import text_or_empty
from waymark.llm.tables import CONVERSATIONS, DOCUMENTS, PAGES
from waymark.sources.scratch import create_scratch_folder

N_SHARDS = 24
# Per-record storage overhead in addition to the text.
RECORD_HEADER_BYTES = 8


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with assistant spans, dropping prefixes of longer ones."""
    return chat.format_conversations(CONVERSATIONS.read(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of two.
    """
    return simhash.find_near_duplicates(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
        "kept",
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard assignment before and after adding one shard.

    The initial layout has two regions, three racks per region and four shards per rack. The new
    shard starts a third region, so it receives a proportional share and no other documents move.
    Sizes and checksums are computed on the texts after shard assignment.
    """
    tree, expanded_tree = (
        sharding.ShardTree.regular(n) for n in (N_SHARDS, N_SHARDS + 1)
    )
    records = DOCUMENTS.read(spark, data_dir).select(
        "doc_id", text_or_empty().alias("text")
    )
    return sharding.assign_shards(records, tree).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        expanded_tree.shard_of(col("doc_id")).alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return html_extraction.extract_main_text(PAGES.read(spark, data_dir)).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "partner_id",
        "n_shared_lines",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and the remaining text's digest."""
    return line_dedup.drop_repeated_lines(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encoded_documents(DOCUMENTS.read(spark, data_dir), tokenizer_file).drop(
        "token_ids"
    )


def encoded_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return each row's ``token_ids``, their count and digest, and a digest of the decoded text."""
    round_trip = bpe.load_tokenizer(tokenizer_file).round_trip(col("text"))
    return docs.select("doc_id", round_trip.alias("coded")).select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("coded.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
        col("coded.ids").alias("token_ids"),
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write and return packed 2,048-token training sequences, using a scratch folder by default."""
    docs = DOCUMENTS.read(spark, data_dir)
    tokenizer = bpe.load_tokenizer(tokenizer_file)
    output_path = (
        output_dir or f"{create_scratch_folder(spark, 'packed')}/sequences.parquet"
    )
    return packing.write_sequences(packing.pack_documents(docs, tokenizer), output_path)


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return quality.assess_quality(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
        "character_distance",
        "word_distance",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(DOCUMENTS.read(spark, data_dir)).drop(
        "document"
    )


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[ \x09-\x0D]', '', 'g') AS bare
    FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY bare ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       doc_id = keep_id AS kept,
       sha256(bare) AS text_sha256
FROM texts
"""


def training_recipe(topic: Column | None = None) -> mixing.Recipe:
    """Build a recipe that samples 70% of tokens, downweighting large sources, languages and topics.

    If no topic column is given, topics are derived from keywords in the text.
    """
    topic = mixing.keyword_topic(text_or_empty()) if topic is None else topic
    margins = {
        "source": mixing.Margin(col("source"), exponent=0.7),
        "lang": mixing.Margin(col("lang"), exponent=0.85),
        "topic": mixing.Margin(topic, exponent=0.85),
    }
    return mixing.Recipe(margins, token_share=0.7)


def mixture_sample(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's calibrated sampling rate and whether it is in the training mixture."""
    n_tokens = bpe.load_tokenizer(tokenizer_file).count(col("text"))
    docs = DOCUMENTS.read(spark, data_dir)
    return mixing.sample_mixture(docs, n_tokens, training_recipe()).drop("document")
