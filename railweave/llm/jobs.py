"""Jobs that run each corpus operator on a directory of tables with its production settings.

The input tables are ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``,
``quality``) and ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``). If an operator
returns texts or token ids, its job reports their sizes and checksums instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2

from railweave.llm import mixing, quality
from railweave.llm.chat import render_perspectives
from railweave.llm.exact_dedup import find_copies
from railweave.llm.inverted_index import InvertedIndex
from railweave.llm.jaccard_join import find_near_copies
from railweave.llm.packing import PackingConfig, pack_documents
from railweave.llm.paragraph_dedup import remove_repeated_passages
from railweave.llm.search import search
from railweave.llm.suffix_dedup import remove_repeats
from railweave.llm.texts import select_texts
from railweave.llm.token_counts import UnigramModel, count_tokens
from railweave.sources.tables import read_table

BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 10 BM25 matches for each document whose id is divisible by 100."""
    docs = read_table(spark, source, "documents")
    queries = docs.filter("doc_id % 100 = 0").selectExpr("doc_id AS query_id", "text")
    return search(InvertedIndex.of(docs), queries)


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1024-token sequences and return the position of each piece.

    A sequence is padded to full capacity unless its length is a power of two.
    """
    docs = read_table(spark, source, "documents")
    config = PackingConfig()
    return pack_documents(
        docs, tokenizer_file(BPE_FILE, tokenizer_dir), config
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        f"if(bit_count(sequence_tokens) = 1, 0, {config.capacity} - sequence_tokens) AS padding",
        "sequence_cost",
    )


def chat_perspectives(spark: SparkSession, source: str) -> DataFrame:
    """Render each conversation once per participant, with the spans to train on."""
    return render_perspectives(read_table(spark, source, "conversations"))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Plan a mix 1.5 times the corpus size, with source weights cycling through 5, 2 and 1."""
    doc_stats = mixing.measure_documents(read_table(spark, source, "documents"))
    return mixing.plan_mix(doc_stats, mixing.cyclic_weights(doc_stats))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Fit a ranker on the labels outside the 20% holdout set, then score all documents."""
    docs = read_table(spark, source, "documents")
    ranker = quality.fit_ranker(
        docs, read_table(spark, source, "labels").filter(~is_held_out())
    )
    scored = quality.score_documents(docs, ranker)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Group exact duplicate texts and mark the row with the largest id in each group as kept."""
    docs = read_table(spark, source, "documents")
    digests = select_texts(docs).select(
        "doc_id", sha2("text", 256).alias("text_sha256")
    )
    groups = find_copies(docs, keep_largest=True).withColumn(
        "kept", expr("doc_id = keep_id")
    )
    return groups.join(digests, "doc_id")


def repeated_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and summarise the result for each document."""
    return _summarise_removals(remove_repeats(read_table(spark, source, "documents")))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages that duplicate earlier ones and summarise the result for each document."""
    return _summarise_removals(
        remove_repeated_passages(read_table(spark, source, "documents"))
    )


def near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, source, "documents")
    return find_near_copies(docs, shingle_words=4, similarity=0.85)


def token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and unigram tokens."""
    model = UnigramModel.from_sentencepiece(tokenizer_file(PIECE_FILE, tokenizer_dir))
    return count_tokens(read_table(spark, source, "documents"), model)


def is_held_out() -> Column:
    """Return a predicate that is true if ``doc_id`` is in the 20% evaluation holdout set."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _summarise_removals(deduplicated: DataFrame) -> DataFrame:
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
