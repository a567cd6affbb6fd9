"""Queries that run each corpus operator with default parameters on its full table in a data directory.

The reports contain digests and counts instead of full texts, so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    length,
    lit,
    lower,
    sha2,
    size,
    sort_array,
)

from tallyhouse.functions.columns import alias_columns
from tallyhouse.llm import (
    bpe,
    decontamination,
    exact_dedup,
    hard_negatives,
    language_id,
    line_dedup,
    lm_scoring,
    packing,
    simhash,
    spelling,
    substring_dedup,
    toxicity,
    warc,
)
from tallyhouse.llm.corpus import in_fold, read_table, table_path
from tallyhouse.operators.frames import spread
from tallyhouse.runtime import new_scratch_path


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all `pages` to WARC archives, read them back, and report each payload's size and digest."""
    archive_dir = new_scratch_path(spark, "warc")
    index = warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    payload_cols = alias_columns(
        payload_bytes=length("payload").cast("long"),
        payload_digest=sha2("payload", 256),
    )
    return warc.read_pages(index, archive_dir).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication: the largest id with identical text."""
    source_path = table_path(data_dir, "documents")
    dedup_dir = new_scratch_path(spark, "exact-dedup")
    resolved = exact_dedup.select_canonical_documents(
        exact_dedup.deduplicate_new_files(spark, source_path, dedup_dir)
    )
    return resolved.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on `labels`, holding out one of five folds."""
    held_out = in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.train_toxicity_model(
        read_table(spark, data_dir, "documents"), labels
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    scored = toxicity.score_toxicity(_read_documents(spark, data_dir), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings that also occur in a document with a smaller id."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = substring_dedup.remove_repeated_substrings(documents)
    summary_cols = alias_columns(
        n_removed=col("n_bytes") - length("kept"),
        n_spans=_count("removed"),
        kept_sha256=sha2("kept", 256),
    )
    return cleaned.select("doc_id", "n_bytes", *summary_cols)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on `lang`, holding out one of three folds."""
    held_out = in_fold(1, 3)
    model = language_id.train_language_identifier(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = language_id.identify_languages(
        _read_documents(spark, data_dir), model
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under unigram and hidden Markov models, holding out one of five folds."""
    held_out = in_fold(1, 5)
    documents = _read_documents(spark, data_dir)
    model = lm_scoring.train_language_model(documents.filter(~held_out))
    scored = lm_scoring.score_texts(documents, model).withColumns(
        {"held_out": held_out, "train_tokens": lit(model.train_tokens).cast("long")}
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with `benchmark`, and the benchmark items it matches."""
    overlap = decontamination.find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    item_cols = alias_columns(
        n_items=_count("item_ids"), items_sha256=sha2(item_ids_csv, 256)
    )
    return overlap.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id in its connected component (Hamming distance <= 2)."""
    clusters = simhash.cluster_near_duplicates(_read_documents(spark, data_dir))
    return clusters.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing lines that occur in ten or more documents."""
    cleaned = line_dedup.drop_common_lines(_read_documents(spark, data_dir))
    n_dropped = _count("dropped_lines")
    count_cols = alias_columns(
        n_lines=_count("kept_lines") + n_dropped, n_dropped=n_dropped
    )
    return cleaned.select(
        "doc_id", *count_cols, sha2("kept_text", 256).alias("kept_sha256")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document with a byte-level BPE tokenizer."""
    vocabulary = bpe.Vocabulary.load(tokenizer_file)
    decoded = bpe.encode_and_decode(_read_documents(spark, data_dir), vocabulary)
    digest_cols = alias_columns(
        ids_sha256=sha2("token_ids", 256), decoded_sha256=sha2("decoded_text", 256)
    )
    return decoded.select("doc_id", "n_tokens", *digest_cols)


def training_triples(
    spark: SparkSession, data_dir: str, anchor_step: int = 100
) -> DataFrame:
    """Mine positives and hard negatives from all `embeddings` for anchors whose id is a multiple of `anchor_step`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return hard_negatives.mine_hard_negatives(
        embeddings, col("vec_id") % anchor_step == 0
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long, repeated word in the documents to the more frequent spelling it is a variant of, if any."""
    return spelling.group_variants(
        spelling.extract_word_occurrences(_read_documents(spark, data_dir))
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Report the position of each document, or each piece of a long one, in the 2048-token training sequences."""
    pieces = packing.chunk_documents(
        _read_documents(spark, data_dir), bpe.Vocabulary.load(tokenizer_file)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "piece", "start", "length", checksum)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _count(array_col: str) -> Column:
    return size(array_col).cast("long")
