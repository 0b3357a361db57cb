"""Text corpus audit jobs. Each summarizes an operator's output in a few columns that are easy to compare across runs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    expr,
    inline,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tallyhouse.llm import (
    bpe,
    decontamination,
    licenses,
    pii,
    quality,
    repeats,
    simhash,
    urls,
)
from tallyhouse.llm.crf import ChainCRF
from tallyhouse.llm.pivot_index import PivotIndex, quantize
from tallyhouse.llm.sharding import ShardedTable
from tallyhouse.llm.texts import text_bytes
from tallyhouse.sources.inputs import input_path

__all__ = [
    "balanced_shards",
    "benchmark_overlap",
    "license_scan",
    "near_duplicates",
    "nearest_embeddings",
    "personal_data",
    "quality_scores",
    "repeated_passages",
    "token_round_trip",
    "url_verdicts",
]

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# License notices and PII kinds that the audits also report separately.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
BASE_KINDS = ("email", "ip", "card", "phone")
# Default URL rules as (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Storage overhead per document, in addition to its text.
ROW_OVERHEAD_BYTES = 8


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, table))


def load_vocabulary(rank_file: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from ``rank_file``, defaulting to the multilingual rank file in ``TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_rank_file(
        rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    return bpe.encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), load_vocabulary(rank_file)
    ).select(
        "doc_id",
        expr("octet_length(packed_ids) div 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, reuse score, and word positions of the three most common notices."""
    scans = licenses.scan_licenses(
        read_corpus_table(spark, data_dir, "documents")
    ).select("doc_id", "license.*")
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    return scans.select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["word"]).alias("first_word"),
        array_max(base_notices["word"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_notices["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts of emails, IP addresses, card numbers and phone numbers."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    return pii.find_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(_format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        _format_spans(col("pii")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = repeats.MIN_REPEAT_BYTES
) -> DataFrame:
    """Return each document's byte count in long repeated passages and a digest of the remaining bytes."""
    size_bytes = octet_length(text_bytes("text")).cast("long")
    return repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_bytes
    ).select(
        "doc_id",
        size_bytes.alias("n_bytes"),
        (size_bytes - octet_length("kept")).alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, shards: int = 24, output_dir: str | None = None
) -> DataFrame:
    """Rebalance the document files into shards of roughly equal byte size and return each document's location.

    Documents are assigned by size rather than by key, so the assignment after adding a shard
    (``grown_shard``) cannot be predicted and is always null.
    """
    size_bytes = octet_length(text_bytes("text")).cast("long") + ROW_OVERHEAD_BYTES
    table = ShardedTable.from_parquet(spark, input_path(data_dir, "documents"))
    resharded_df = table.reshard([1] * shards, size_bytes, output_dir).read()
    return resharded_df.select(
        "doc_id",
        size_bytes.alias("size"),
        crc32(text_bytes("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that match the benchmark, and a summary of the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return decontamination.mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: DataFrame | None = None,
    labelled: DataFrame | None = None,
) -> DataFrame:
    """Allow or block each page using the longest matching URL rule, falling back to a model.

    ``rules`` (host, path, verdict) overrides the default rules. The model is trained on ``labelled``
    (url, blocked) if given, and otherwise on a sample of the pages that match a rule.
    """
    if rules is None:
        default_rules = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
        rules = (
            spark.range(1, numPartitions=1)
            .select(inline(default_rules))
            .toDF("host", "path", "verdict")
        )
    classified_df = urls.classify_urls(
        read_corpus_table(spark, data_dir, "pages"), rules, labelled
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Return the exact top ``k`` by integer inner product for each embedding whose id is a multiple of ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        col("vec_id").alias("id"), quantize("embedding", scale).alias("vector")
    )
    neighbors = PivotIndex.build(vectors).search(
        vectors.filter(col("id") % query_every == 0), k
    )
    return neighbors.withColumnRenamed("id", "vec_id")


def _is_holdout() -> Column:
    """Return whether a document is in the deterministic 25% holdout set, which is excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(spark: SparkSession, data_dir: str) -> ChainCRF:
    """Train the line-level quality model on the labelled documents in ``data_dir``, excluding the holdout set."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return quality.fit_quality_model(docs, labels.filter(~_is_holdout()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = quality.score_quality("text", train_quality_model(spark, data_dir))["score"]
    scored_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= quality.MIN_QUALITY_SCORE).cast("int")
    )
