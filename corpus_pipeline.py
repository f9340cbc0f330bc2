"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last return the ``documents`` schema. Extra columns of any name or type pass through unchanged,
text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tagatlas.llm.exact_dedup import drop_exact_duplicates
from tagatlas.llm.mixing import mix_documents
from tagatlas.llm.queries import (
    TRAINING_MIX,
    pack_documents,
    read,
    train_toxicity_model,
)
from tagatlas.llm.simhash import drop_near_duplicates
from tagatlas.llm.toxicity import drop_toxic
from tagatlas.scratch import materialize, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null and empty texts are kept, and nothing is dropped if there are no labels. Duplicate rows
    get the same prediction, and rows with a null id are classified like any other.
    """
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id.

    Null and empty texts compare equal, null ids rank lowest, and duplicate rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    All texts with no words form one cluster. A row with a null id is kept only if every id in its
    cluster is null, and duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix; copies keep the original id.

    Null is treated as a separate source, null text counts as zero words, and sources with no words
    are excluded. Duplicate rows are sampled the same number of times.
    """
    return mix_documents(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every document copy to a training sequence.

    Null or empty text yields a chunk with a single separator. Duplicate rows are packed separately,
    null ids stay null, and ``doc_id`` is the only input column preserved.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
