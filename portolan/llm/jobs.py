"""The text operators over whole tables: each job reads ``<data_dir>/<table>.parquet`` and returns one
row per document, or per query and neighbour."""

from __future__ import annotations

import os
import posixpath
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm import (
    byte_bpe, conversation_repair, exact_duplicates, mixing, near_duplicates, neighbours, passage_quality, quality_rules, secrets, surrogates, token_alignment,
    token_counts, toxicity,
)
from portolan.llm.labelled import fold_of
from portolan.sources.tables import table_path

#: Session setting with the secret behind the surrogates of private data.
SURROGATE_KEY = "spark.portolan.surrogateKey"
#: Sources by the domain they belong to: patterns of whole names.
DOMAINS = {"hub": "src0", "feeds": "src[1-9]", "archive": "src1[0-9]"}
#: Target weights of the mix; names not listed weigh 1.
WEIGHTS = {"domain": {"hub": 3, "feeds": 4, "archive": 3}, "lang": {"en": 5, "de": 2, "fr": 2, "es": 1}}


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return posixpath.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key(spark: SparkSession) -> str:
    """The key in the session's settings. Without one, a random key that nobody knows: stand-ins then agree
    within the run only."""
    return spark.conf.get(SURROGATE_KEY, None) or token_hex(32)


def domain_of() -> Column:
    out = F.lit("other")
    for domain, pattern in DOMAINS.items():
        out = F.when(F.col("source").rlike(f"^(?:{pattern})$"), domain).otherwise(out)
    return out


def private_data_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with private data replaced by surrogates."""
    return surrogates.replace_private(_read(spark, data_dir, "documents"), surrogate_key(spark))


def weighted_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix as large as the corpus, with target weights by domain, language and source."""
    return mixing.mix(_read(spark, data_dir, "documents"), domain_of(), WEIGHTS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: known secrets by kind, a digest of their spans, and all spans as text."""
    found = secrets.find_secrets(_read(spark, data_dir, "documents"))
    kinds = F.transform("spans", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in secrets.KINDS[:3]]
    known = F.filter("spans", lambda s: s.kind != "entropy")
    return found.select(
        "doc_id", *counts, F.sha2(secrets.spans_as_text(known), 256).alias("base_sha256"),
        secrets.spans_as_text(F.col("spans")).alias("spans"),
    )


def near_duplicates_by_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest doc_id of its near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(_read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the probability that it is toxic, learned outside the held-out fifth."""
    docs, held_out = _read(spark, data_dir, "documents"), fold_of(F.col("doc_id"), 5) == 0
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, _read(spark, data_dir, "labels"), ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its statistics, whether it fails the fixed rules, and whether it is kept."""
    docs = _read(spark, data_dir, "documents")
    judged = quality_rules.judge(docs.select("doc_id", "text"), quality_rules.fit_rules(docs, _read(spark, data_dir, "labels")))
    counts = [F.col(f"quality_counts.{c}").alias(c) for c in quality_rules.COUNTS[:5]]
    return judged.select("doc_id", *counts, quality_rules.base_failed("quality_counts").alias("base_failed"), F.col("quality_kept").alias("kept"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its tokens, and digests of the token ids and of the text decoded from them."""
    return round_trip(_read(spark, data_dir, "documents"))


def round_trip(docs: DataFrame, *more: str) -> DataFrame:
    """Per document: its number of tokens and both digests, and ``more`` columns of the encoded text, such as ``ids``."""
    tokens = byte_bpe.read_ranks(docs.sparkSession, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    decoded = byte_bpe.decode(byte_bpe.encode(docs, tokens), tokens)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), *more,
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the probability of good quality, learned outside the held-out quarter."""
    docs, held_out = _read(spark, data_dir, "documents"), fold_of(F.col("doc_id"), 4) == 2
    scored = passage_quality.score_quality(docs, passage_quality.fit_quality(docs, _read(spark, data_dir, "labels"), ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= passage_quality.GOOD_FROM).cast("int").alias("predicted"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes and tokens, and whether it exceeds a context of 2048 tokens."""
    tokenizer = token_counts.read_tokenizer(spark, tokenizer_file("word_bpe_49k.json"))
    counted = token_counts.count_tokens(_read(spark, data_dir, "documents"), tokenizer)
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def conversation_repairs(conversations: DataFrame) -> DataFrame:
    """Per conversation: its faults, and what the cheapest repair of its structure costs and leaves."""
    return conversation_repair.summarise_repairs(conversation_repair.repair_conversations(conversations))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: which copy of its text stays, and how many there are."""
    return exact_duplicates.find_duplicates(_read(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: tokens of two tokenizers, the groups in which they cover the same bytes, and how
    usual the links between them are."""
    vocabularies = (token_alignment.read_file(spark, tokenizer_file(name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = token_alignment.align_tokens(_read(spark, data_dir, "documents"), *vocabularies)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    scored = token_alignment.score_links(aligned.select("doc_id", "n_a", "n_b", "pairs", "times", digest))
    return scored.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
