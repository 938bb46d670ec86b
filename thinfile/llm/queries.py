"""Queries that run each operator over its full input table in the ``source`` directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, size, when

from thinfile.llm import (
    decontamination,
    exact_dedup,
    hard_negatives,
    html_extraction,
    language_id,
    lexical_search,
    line_dedup,
    mixing,
    near_dedup,
    secret_scan,
    token_counts,
    toxicity,
)
from thinfile.llm.string_kernel import WindowScorer
from thinfile.sources.store import Store

SOURCE_WEIGHTS = (5, 2, 1)


def _read_documents(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    return Store(spark, source).read("documents").select("doc_id", "text", *columns)


def held_out() -> Column:
    """Return a boolean column flagging the 25% of documents held out from model training."""
    return (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def toxicity_model(spark: SparkSession, source: str) -> WindowScorer:
    """Fit the toxicity classifier on the labelled documents that are not held out."""
    labels = (
        Store(spark, source).read("labels").select("doc_id", "toxic").where(~held_out())
    )
    return toxicity.fit_toxicity_model(
        toxicity.sample_labelled_documents(_read_documents(spark, source), labels)
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove near duplicates of earlier lines from each document and report which lines were removed."""
    cleaned = line_dedup.dedup_lines(_read_documents(spark, source))
    return cleaned.withColumn("n_removed", size("removed_lines").cast("long"))


def page_main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = Store(spark, source).read("pages").select("page_id", "url", "html")
    return html_extraction.extract_main_text(
        pages, html_extraction.train_labeller(pages)
    ).drop("html")


def document_token_counts(
    spark: SparkSession,
    source: str,
    tokenizer: str = "word_bpe_49k.json",
    limit: int = 2048,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those with more than ``limit`` tokens."""
    counts = token_counts.count_tokens(
        _read_documents(spark, source), token_counts.load_tokenizer(tokenizer)
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the documents that are not held out."""
    profiles = language_id.fit_language_profiles(
        _read_documents(spark, source, "lang").where(~held_out())
    )
    predictions = language_id.identify_languages(
        _read_documents(spark, source), profiles
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def source_mix_word_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the words sampled from each document for a data mix whose source weights cycle through 5, 2 and 1."""
    docs = _read_documents(spark, source, "source")
    return mixing.count_sampled_words(
        mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


def near_duplicates(
    spark: SparkSession, source: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return near_dedup.find_near_duplicate_groups(
        _read_documents(spark, source),
        near_dedup.MinHashConfig(shingle_words, threshold),
    )


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's exact-duplicate group, whether the document is kept, and the SHA-256 of its text."""
    docs = _read_documents(spark, source).withColumn(
        "text_sha256", sha2(coalesce("text", lit("")), 256)
    )
    return exact_dedup.exact_duplicate_groups(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def contaminated_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and closest match."""
    docs = _read_documents(spark, source)
    leaks = decontamination.find_leaks(docs, Store(spark, source).read("benchmark"))
    return decontamination.flag_contaminated(docs, leaks).drop("text")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    scored = toxicity.score_toxicity(
        _read_documents(spark, source), toxicity_model(spark, source)
    )
    return scored.select("doc_id", held_out(), "score", "predicted")


def document_secrets(
    spark: SparkSession, source: str, ledger: str | None = None
) -> DataFrame:
    """Return each document's secret count per base rule, a digest of those findings, and the spans from all rules."""
    scanned = secret_scan.scan_secrets(_read_documents(spark, source), ledger)

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(secret_scan.format_findings(filter_findings(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        secret_scan.format_findings(col("findings")).alias("spans"),
    )


def hard_negative_triples(spark: SparkSession, source: str) -> DataFrame:
    """Mine positives and hard negatives, using every 50th embedding as an anchor.

    Label noise is injected by shifting every 7th embedding to the next of the ten labels.
    """
    vec_id = col("vec_id")
    label = col("label").cast("long")
    noisy_label = when(vec_id % 7 == 0, (label + 1) % 10).otherwise(label)
    embeddings = (
        Store(spark, source).read("embeddings").withColumn("label", noisy_label)
    )
    return hard_negatives.mine_hard_negatives(embeddings, vec_id % 50 == 0)


def top_matching_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 20 matching documents for each benchmark item."""
    return lexical_search.rank_documents(
        _read_documents(spark, source), Store(spark, source).read("benchmark")
    )
