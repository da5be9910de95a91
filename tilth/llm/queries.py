"""Queries that apply the corpus operators, with production settings, to full tables in a data directory.

Results contain digests instead of texts and token ids, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.llm import (
    chat,
    context_tree,
    embedding_dedup,
    lexical_search,
    merkle,
    mixing,
    packing,
    repeats,
    secret_scan,
    sharding,
    simhash,
    top_k,
    toxicity,
    word_model,
)
from tilth.llm.tokens import read_tokenizer
from tilth.llm.vectors import quantise
from tilth.session import configure

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
REPEAT_WINDOW_BYTES = 400
TOXICITY_THRESHOLD = 0.7
SHINGLE_WORDS = 3
SIMHASH_RADIUS = 2
VECTOR_SCALE = 1024
QUERY_SAMPLE_INTERVAL = 100
NUM_NEIGHBOURS = 10
DUPLICATE_COSINE_THRESHOLD = 0.98
SHARDS = 24
RECORD_HEADER_BYTES = 8
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
MERKLE_FANOUT = 8
CONTEXT_BYTES = 4
TOP_K_MATCHES = 20

_CHAT_DIGEST_COLUMNS = {"said": "turns_sha256", "loss": "loss_sha256"}

# DuckDB reference query for the nearest-neighbour search; scores every pair.
NEAREST_BY_INNER_PRODUCT_SQL = (
    Path(__file__).with_name("nearest_by_inner_product.sql").read_text("utf-8")
)
# DuckDB reference query for the lexical ranking; joins on terms.
BENCHMARK_MATCHES_SQL = (
    Path(__file__).with_name("benchmark_matches.sql").read_text("utf-8")
)


def read_corpus_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read ``<sf_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return configure(spark).read.parquet(f"{sf_dir}/{table_name}.parquet")


def pack_with_checksums(docs: DataFrame, scatter: bool = False) -> DataFrame:
    """Pack documents into training sequences and add a CRC32 checksum of each piece's token ids."""
    tokenizer = read_tokenizer(TOKENIZER_FILE)
    pieces = packing.pack_documents(
        docs, tokenizer, SEQUENCE_TOKENS, by_word=True, scatter=scatter
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2048-token sequences."""
    return pack_with_checksums(read_corpus_table(spark, sf_dir, "documents")).drop(
        "ids"
    )


def repeat_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate 400-byte passages and return per-document removal counts and a digest of the remaining text."""
    return repeats.remove_repeats(
        read_corpus_table(spark, sf_dir, "documents"), REPEAT_WINDOW_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def is_held_out() -> Column:
    """Return a predicate for the third of ids whose labels are held out for evaluation and never used in training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train with toxic documents as positives and all documents as unlabelled. Other labels only inform the prior."""
    train_labels = (
        labels.filter(~is_held_out())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic") == 1).alias("toxic"))
    )
    return toxicity.fit_from_labels(docs, train_labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scored = toxicity.with_toxicity(
        docs, train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, sf_dir, "documents"), SHINGLE_WORDS, SIMHASH_RADIUS
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_by_inner_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every hundredth embedding, return the ten others with the highest integer inner product."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise("embedding", VECTOR_SCALE).alias("vector")
    )
    return top_k.top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        NUM_NEIGHBOURS,
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, its group, and whether deduplication keeps it."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus_table(spark, sf_dir, "embeddings"), DUPLICATE_COSINE_THRESHOLD
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for secrets and return counts and a digest for the base rules, plus spans for all rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(
        read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards whose row counts differ by at most one."""
    return sharding.assign_shards(
        read_corpus_table(spark, sf_dir, "documents"), SHARDS
    ).select(
        "doc_id",
        (F.col("n_bytes") + RECORD_HEADER_BYTES).alias("size"),
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "hops",
    )


def build_weighted_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a corpus-sized mix with source weights cycling through 5, 2, 1 and at most three epochs per source."""
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MAX_EPOCHS
    )


def mixed_word_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the weighted mix takes from each document, with its source's size and target."""
    return build_weighted_mix(read_corpus_table(spark, sf_dir, "documents")).taken()


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a context tree model and a unigram model, both trained on a 90% split."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 10).eqNullSafe(0)
    train_docs = docs.filter(~held_out)
    tree_model = context_tree.fit_context_tree(train_docs, CONTEXT_BYTES)
    unigram_model = word_model.fit_word_model(train_docs)
    return context_tree.score_documents(
        docs, tree_model, unigram_model.scorer()
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top twenty documents for each benchmark item, ranked by lexical match."""
    items, docs = (
        read_corpus_table(spark, sf_dir, name) for name in ("benchmark", "documents")
    )
    return lexical_search.rank_documents(items, docs, TOP_K_MATCHES)


def verify_document_proofs(docs: DataFrame, presented_text: Column) -> DataFrame:
    """Return each document's manifest entry and whether its Merkle proof verifies against ``presented_text``."""
    fields = [
        presented_text if name == "text" else name for name in merkle.DOCUMENT_FIELDS
    ]
    presented_leaf = merkle.leaf_hash(*fields).alias("presented")
    manifest = merkle.build_manifest(
        docs, carried=[presented_leaf], fanout=MERKLE_FANOUT
    ).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(merkle.flatten_proof("proof"), ""), 256).alias(
            "proof_sha256"
        ),
        merkle.compute_root_from_proof("presented", "proof").alias("folded_root"),
    )
    return manifest.withColumn("verified", F.col("folded_root") == F.col("root"))


def chat_round_trip(turns: DataFrame, most_joined_bytes: int = 64 << 20) -> DataFrame:
    """Format conversations, parse them back, and hash each one's turns and the text selected by its loss mask.

    Spark can only hash a complete string, so split conversations are concatenated first. Conversations larger than
    ``most_joined_bytes`` are too big for one row and are hashed incrementally in Python, with the same result.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed = chat.format_conversations(turns).withColumns(
        {
            "turns": chat.parse_turns(F.col("text"), F.col("open_role")),
            "loss": F.array_join(
                chat.extract_loss_texts(F.col("text"), F.col("loss_spans")), ""
            ),
        }
    )
    summary_cols = {
        "n_turns": F.size("turns").cast("long"),
        "said": F.array_join(lines, ""),
        "loss_chars": F.length("loss").cast("long"),
        "loss": F.col("loss"),
        "formatted_chars": F.length("text").cast("long"),
        "n_messages": F.col("n_messages").cast("long"),
    }

    def select_parts(condition: Column) -> DataFrame:
        return (
            parsed.filter(condition)
            .withColumns(summary_cols)
            .select("conv_id", "part", *summary_cols)
        )

    def aggregate_column(name: str) -> Column:
        concatenated = F.array_join(
            F.sort_array(F.collect_list(F.struct("part", name)))[name], ""
        )
        return (concatenated if name in _CHAT_DIGEST_COLUMNS else F.sum(name)).alias(
            name
        )

    is_split = F.col("parts") > 1
    fits_in_row = F.col("n_bytes") <= most_joined_bytes
    conversations = select_parts(~is_split).drop("part")
    if not (mergeable_parts := select_parts(is_split & fits_in_row)).isEmpty():
        conversations = conversations.unionByName(
            mergeable_parts.groupBy("conv_id").agg(*map(aggregate_column, summary_cols))
        )
    hashed = conversations.withColumns(
        {name: F.sha2(name, 256) for name in _CHAT_DIGEST_COLUMNS}
    ).withColumnsRenamed(_CHAT_DIGEST_COLUMNS)
    if (oversized := select_parts(is_split & ~fits_in_row)).isEmpty():
        return hashed
    sorted_parts = oversized.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return hashed.unionByName(
        sorted_parts.mapInArrow(_digest_parts, hashed.schema.toNullable())
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row of sums and digests per conversation, streaming over pre-sorted parts without concatenating them."""
    parts = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
    for conv_id, conv_parts in itertools.groupby(
        parts, lambda part: part["conv_id"][0]
    ):
        aggregates = {}
        for part in conv_parts:
            (values,) = part.drop_columns(["conv_id", "part"]).to_pylist()
            for name, value in values.items():
                if name in _CHAT_DIGEST_COLUMNS:
                    aggregates.setdefault(
                        _CHAT_DIGEST_COLUMNS[name], hashlib.sha256()
                    ).update(value.encode())
                else:
                    aggregates[name] = aggregates.get(name, 0) + value
        aggregates |= {
            name: aggregates[name].hexdigest() for name in _CHAT_DIGEST_COLUMNS.values()
        }
        yield pa.RecordBatch.from_pylist([aggregates]).add_column(
            0, "conv_id", pa.repeat(conv_id, 1)
        )
