"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory. All but
the last preserve their input columns, regardless of name. Null text is treated as empty, rows with
a null ``doc_id`` are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from railweave.llm import mixing, quality
from railweave.llm.exact_dedup import drop_exact_duplicates
from railweave.llm.jaccard_join import drop_near_duplicates
from railweave.llm.jobs import BPE_FILE, is_held_out, tokenizer_file
from railweave.llm.packing import pack_documents
from railweave.sources.tables import read_table
from railweave.sources.workspace import cleans_up, store_and_release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a ranker trained on ``labels``; identical texts get the same result."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return quality.drop_low_quality(docs, quality.fit_ranker(docs, labels))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights, preserving ids."""
    doc_stats = mixing.measure_documents(docs)
    return mixing.apply_mix(
        docs, mixing.plan_mix(doc_stats, mixing.cyclic_weights(doc_stats))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return the segments with their token ids."""
    segments = pack_documents(docs, tokenizer_file(BPE_FILE))
    return segments.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("ngram_jaccard_join", dedup_near),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


@cleans_up
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = store_and_release(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
