"""Jobs that apply the operators to full input tables. Each job returns a compact audit row per record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.errors import DataCheckError
from dwellmark.llm.archive_reader import read_index, read_records, resolve_revisits
from dwellmark.llm.archive_writer import ArchiveConfig, write_archives
from dwellmark.llm.bpe import tokenize
from dwellmark.llm.chat import (
    PART_BYTES,
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
)
from dwellmark.llm.host_rules import METRIC_COLUMNS, QualityRules, evaluate_documents
from dwellmark.llm.importance import (
    ResamplingConfig,
    QualityClassifier,
    resample_documents,
)
from dwellmark.llm.lexical_search import RankingConfig, rank_documents
from dwellmark.llm.mixing import MixConfig, plan_mix
from dwellmark.llm.personal_data import SpanModel, find_personal_data, redact
from dwellmark.llm.personal_kinds import PII_KINDS
from dwellmark.llm.respelling import respell
from dwellmark.llm.sharding import assign_shards, rendezvous_shard, write_shards
from dwellmark.llm.simhash import SimHashConfig, find_near_duplicates
from dwellmark.llm.spelling import SpellingConfig, group_variants, extract_words
from dwellmark.llm.tables import read_corpus
from dwellmark.llm.text import encode_utf8
from dwellmark.llm.url_filter import (
    TemplateTreeConfig,
    TemplateTree,
    UrlRule,
    evaluate_urls,
)
from dwellmark.llm.vocabulary import load_vocabulary
from dwellmark.llm.weighted_sampling import signature_to_hex, with_signatures
from dwellmark.sources import files
from dwellmark.sources.outputs import run_folder, write_table
from dwellmark.staging import stage

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# Matches non-visible HTML markup: scripts, styles, tags and entity references.
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;"
# Framing overhead included when computing the size of a shard record.
RECORD_OVERHEAD_BYTES = 16


def chat_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ranks_path: str | None = None,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Write conversations as token ids with loss masks, and return digests of the data read back."""
    vocabulary = load_vocabulary(ranks_path)
    sequences = format_conversations(
        read_corpus(spark, data_dir, "conversations"), vocabulary, template, part_bytes
    )
    written_df = write_table(sequences, run_folder(spark, out_dir, "chat_sequences"))
    return compute_conversation_digests(written_df, vocabulary, template)


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    packaging: ArchiveConfig = ArchiveConfig(),
) -> DataFrame:
    """Write the pages to ZIP-packaged WARC archives, and read every record back by its byte range.

    Returns one row per page read back, with its full payload size and digest, its record type (response or revisit)
    and, for revisits, the referenced page.
    """
    pages = read_corpus(spark, data_dir, "pages")
    packages = write_archives(pages, run_folder(spark, out_dir, "archives"), packaging)
    id_expr = "try_cast(page_id AS BIGINT) AS page_id"
    size_expr = "bigint(length(payload)) AS own_bytes"
    headers = "record_type", "record_id", "refers_to_record", "payload_digest", "error"
    records = stage(
        read_records(read_index(packages)).selectExpr(id_expr, size_expr, *headers),
        error=F.max("error"),
    )
    if records.metrics["error"]:
        raise DataCheckError(
            f"A record that was just archived cannot be read: {records.metrics['error']}"
        )
    resolved_df = resolve_revisits(
        records, refers_to="page_id", original_bytes="own_bytes"
    )
    payload_bytes_expr = "coalesce(own_bytes, original_bytes) AS payload_bytes"
    return resolved_df.selectExpr(
        "page_id", payload_bytes_expr, "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its cluster of exact and near duplicates."""
    groups = find_near_duplicates(read_corpus(spark, data_dir, "documents"), settings)
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def document_signatures(
    spark: SparkSession, data_dir: str, samples: int = 64, seed: int = 0
) -> DataFrame:
    """Compute a hex signature per document. The fraction of matching samples estimates word-count similarity."""
    signatures_df = with_signatures(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"),
        samples,
        seed,
    )
    return signatures_df.withColumn("signature", signature_to_hex("signature"))


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return the token count and digests of both outputs."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return tokenize(documents, load_vocabulary(ranks_path)).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def label_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's id, URL and ``is_junk``, predicted from its visible text by a model of labelled documents."""
    classifier = QualityClassifier.fit(
        *[read_corpus(spark, data_dir, name) for name in ("documents", "labels")]
    )
    is_junk = F.when(
        F.isnotnull("html"),
        classifier.is_poor(F.regexp_replace("html", _MARKUP_PATTERN, " ")),
    )
    return read_corpus(spark, data_dir, "pages").select(
        "page_id", "url", is_junk.alias("is_junk")
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[UrlRule] = URL_RULES,
    settings: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the labels of pages sharing its path template.

    Templates are learned from :func:`label_pages`. Pages without HTML contribute no label but are still evaluated.
    Empty input produces empty output.
    """
    labelled_df = stage(label_pages(spark, data_dir)).frame
    evaluated_df = evaluate_urls(
        labelled_df, TemplateTree.learn(labelled_df, "is_junk", settings), rules
    )
    return evaluated_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def shard_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = 40
) -> DataFrame:
    """Write documents to equally weighted shards by id, and return a manifest of the written records.

    ``law`` is always ``key``: the assignment depends only on the id and shard count. ``grown_shard`` is the document's
    assignment if one shard were added.
    """
    sharded_df = assign_shards(
        read_corpus(spark, data_dir, "documents"), [1.0] * shards, shuffle_by=["doc_id"]
    )
    return write_shards(sharded_df, run_folder(spark, out_dir, "shards")).select(
        "doc_id",
        (F.length(encode_utf8("text")).cast("bigint") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rendezvous_shard("doc_id", [1.0] * (shards + 1)).alias("grown_shard"),
    )


def source_mix(
    spark: SparkSession, data_dir: str, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Return the number of words each document contributes to the source mix, including repeats."""
    plan = plan_mix(read_corpus(spark, data_dir, "documents"), mix)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_selection(
    spark: SparkSession,
    data_dir: str,
    count: int | None = None,
    settings: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Weight documents by similarity to the positive examples, and flag those selected by importance resampling."""
    documents, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    return resample_documents(documents, labels, count, settings).select(
        "doc_id", "log_weight", "draw", "kept"
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and flag each document as kept unless it fails a base rule or its source is rejected."""
    evaluated_df = evaluate_documents(
        read_corpus(spark, data_dir, "documents"), "source", rules
    )
    return evaluated_df.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "host_rate"
    )


def spelling_variants(
    spark: SparkSession, data_dir: str, settings: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """List the corpus's words, each with the far more frequent word that it is probably a misspelling of."""
    return group_variants(
        extract_words(
            read_corpus(spark, data_dir, "documents"), settings.shortest_word
        ),
        settings,
    )


def respelled_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: SpellingConfig = SpellingConfig(),
) -> DataFrame:
    """Write documents with rare spellings replaced by their canonical forms, along with the replacement table."""
    documents = read_corpus(spark, data_dir, "documents")
    run_dir = run_folder(spark, out_dir, "respelled_documents")
    variants = spelling_variants(spark, data_dir, settings).where("form IS NOT NULL")
    return _write_documents(
        respell(documents, write_table(variants, f"{run_dir}/variants.parquet")),
        run_dir,
    )


def benchmark_search(
    spark: SparkSession, data_dir: str, ranking: RankingConfig = RankingConfig()
) -> DataFrame:
    """Find the top BM25 matches for each benchmark item to detect possible benchmark contamination."""
    return rank_documents(
        read_corpus(spark, data_dir, "benchmark"),
        read_corpus(spark, data_dir, "documents"),
        ranking,
    )


def personal_data_report(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a digest of the base spans."""
    pii_df = find_personal_data(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"),
        threshold=threshold,
    )
    base_spans = "filter(spans, span -> span.is_base)"
    count_exprs = [
        f"bigint(size(filter({base_spans}, s -> s.kind = '{k.name}'))) AS n_{k.name}"
        for k in PII_KINDS
        if k.is_base
    ]
    format_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    span_exprs = (
        f"sha2({format_spans(base_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )
    return pii_df.selectExpr("doc_id", *count_exprs, *span_exprs)


def redacted_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = 0.5,
    model_dir: str | None = None,
) -> DataFrame:
    """Write documents with PII replaced by placeholder tags, and save the model and its reliability estimates.

    If ``model_dir`` points to a previous run's output, that model is applied without refitting, in one pass over the
    texts.
    """
    documents = read_corpus(spark, data_dir, "documents")
    run_dir = run_folder(spark, out_dir, "redacted_documents")
    model = SpanModel.load(spark, model_dir) if model_dir else SpanModel.fit(documents)
    model.save(spark, run_dir)
    files.write_record(spark, f"{run_dir}/reliabilities.json", model.reliabilities())
    return _write_documents(
        documents.withColumn("text", redact("text", model.spans("text", threshold))),
        run_dir,
    )


def _write_documents(df: DataFrame, run_dir: str) -> DataFrame:
    if "n_chars" in df.columns:
        df = df.withColumn(
            "n_chars", F.length("text").cast(df.schema["n_chars"].dataType)
        )
    return write_table(df, f"{run_dir}/documents.parquet")


JOB_GROUPS = {
    "Web pages": (archive_pages, url_verdicts),
    "Selection": (
        quality_selection,
        quality_verdicts,
        near_duplicate_groups,
        document_signatures,
    ),
    "Content": (
        personal_data_report,
        redacted_documents,
        spelling_variants,
        respelled_documents,
        benchmark_search,
    ),
    "Training sets": (source_mix, token_round_trip, chat_sequences, shard_documents),
}
