"""Queries that run the corpus operators with production settings on a data folder's tables.

The SQL constants next to some queries are the equivalent DuckDB statements.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.llm.exact_dedup import mark_exact_duplicates
from tagatlas.llm.line_dedup import drop_repeated_lines
from tagatlas.llm.mixing import MixConfig, allocate_samples, cyclic_weights
from tagatlas.llm.packing import assemble_sequences, chunk_documents, pack_sequences
from tagatlas.llm.quality import LINE_REJECTION_REASONS, assess_quality
from tagatlas.llm.simhash import find_near_duplicate_groups
from tagatlas.llm.substring_dedup import remove_repeated_passages
from tagatlas.llm.text import ascii_lower, text_or_empty
from tagatlas.llm.token_counts import count_tokens
from tagatlas.llm.tokenizer import resolve_tokenizer_path
from tagatlas.llm.toxicity import ToxicityModel, fit_toxicity
from tagatlas.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
TRAINING_MIX = MixConfig(cyclic_weights([3, 1, 2]), total_epochs=1.5, max_epochs=2)
TRAINING_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table from a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_toxicity_model(documents: DataFrame, folder: str) -> ToxicityModel:
    """Train a toxicity model on the documents, holding out 20% of the folder's labels."""
    labels = read(documents.sparkSession, folder, "labels")
    return fit_toxicity(documents, labels.filter(~_is_held_out()))


def pack_documents(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each chunk's position in the training sequences and the CRC-32 of its token ids."""
    tokenizer_path = resolve_tokenizer_path(TRAINING_VOCABULARY, tokenizer_folder)
    chunks = chunk_documents(documents, tokenizer_path, SEQUENCE_TOKENS)
    return pack_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to the model."""
    return classify_urls(
        read(spark, folder, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out of training."""
    documents = _read_texts(spark, folder)
    return (
        train_toxicity_model(documents, folder)
        .score(documents)
        .select(
            "doc_id",
            _is_held_out().alias("held_out"),
            "score",
            (F.col("score") >= 0.5).cast("int").alias("predicted"),
            "evidence",
            F.size("passages").alias("n_passages"),
        )
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    return assess_quality(_read_texts(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *(f"n_{reason}_lines" for reason in LINE_REJECTION_REASONS),
        "lost_share",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, folder))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def line_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document and hash the remaining text."""
    return drop_repeated_lines(_read_texts(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_STRIPPED_SQL = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"

LINE_REMOVALS_SQL = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (SELECT *, {_LOWER_SQL.format(_STRIPPED_SQL)} AS key FROM lines),
judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER same >= 5
        AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring ASCII case."""
    digest = F.sha2(ascii_lower(text_or_empty()), 256)
    marked = mark_exact_duplicates(
        _read_texts(spark, folder).withColumn("text_sha256", digest)
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_COPIES_SQL = f"""
WITH folded AS (SELECT doc_id, {_LOWER_SQL.format("coalesce(text, '')")} AS text FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM folded WINDOW same AS (PARTITION BY text)
"""


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    return allocate_samples(read(spark, folder, "documents"), TRAINING_MIX)


def passage_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the repeated passages (400+ bytes) removed per document and hash the remainder.

    Also counts the words in repeated passages of more than 50 words, regardless of byte length.
    """
    return remove_repeated_passages(_read_texts(spark, folder), report_words=51).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "n_repeated_words",
    )


def sequence_layout(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the position of each chunk."""
    return pack_documents(_read_texts(spark, folder), tokenizer_folder)


def training_sequences(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return their token ids."""
    tokenizer_path = resolve_tokenizer_path(TRAINING_VOCABULARY, tokenizer_folder)
    chunks = chunk_documents(
        _read_texts(spark, folder), tokenizer_path, SEQUENCE_TOKENS
    )
    return assemble_sequences(pack_sequences(chunks, SEQUENCE_TOKENS))


def token_trees(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document with its token count and the tree used to update it after edits."""
    tokenizer_path = resolve_tokenizer_path(TRAINING_VOCABULARY, tokenizer_folder)
    token_counts = count_tokens(_read_texts(spark, folder), tokenizer_path)
    return token_counts.select("doc_id", "text", "n_tokens", "tree")
