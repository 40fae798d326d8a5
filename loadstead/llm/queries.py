"""Queries that run each corpus operator on a full source table with production settings.

A source contains `documents`, `labels`, `benchmark`, `pages` and `embeddings`. Every query takes `(spark, source)` and
returns a narrow table of counts and digests, so that two runs can be compared without transferring any text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.llm.decontamination import find_leaks
from loadstead.llm.frames import salted_left_join, split_words
from loadstead.llm.mixing import Mix, assign_cyclic_weights, mix_sources
from loadstead.llm.repeats import remove_repeats
from loadstead.llm.secret_scan import STRONG_DETECTORS, find_secrets
from loadstead.llm.simhash import group_near_duplicates
from loadstead.llm.token_counts import count_tokens
from loadstead.llm.token_files import read_token_files, write_token_files
from loadstead.llm.tokenizer import tokenizer_path
from loadstead.llm.toxicity import (
    Lexicon,
    fit_lexicon,
    sample_labelled_examples,
    score_toxicity,
)
from loadstead.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    judge_urls,
    mine_rules,
    url_path,
)
from loadstead.llm.vector_search import (
    build_approximations,
    to_fixed_point,
    top_inner_products,
)
from loadstead.operators.joins import lookup_join
from loadstead.session import make_temp_path
from loadstead.sources.raw import scan

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
MAX_EPOCHS = 3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
VECTOR_SCALE = 256
QUERY_STRIDE = 50
NEIGHBOURS = 5
SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)
REPEAT_WORDS = 13
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
TOXICITY_THRESHOLD = 0.3


def build_weighted_mix(docs: DataFrame) -> Mix:
    """Plan a corpus-sized mix with source weights assigned round-robin from `SOURCE_WEIGHT_CYCLE`."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE), max_epochs=MAX_EPOCHS
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's sampled word count in the weighted mix, along with its source's size and target."""
    report = build_weighted_mix(scan(spark, source, "documents")).report()
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component of near duplicates."""
    groups = group_near_duplicates(
        scan(spark, source, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's findings as `kind:start:end`, with counts and a digest of the strong (standalone) ones.

    `values` lists the span to redact for each finding, which for an assignment excludes the variable name.
    """

    def format_spans(spans: Column, start: str = "start") -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span[start], span.end)
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_secrets(scan(spark, source, "documents")).select(
        "doc_id",
        *(count_findings(detector.kind) for detector in STRONG_DETECTORS),
        F.sha2(format_spans(F.filter("spans", lambda span: span.strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        format_spans(F.col("spans"), "value_start").alias("values"),
    )


def document_token_counts(
    spark: SparkSession, source: str, cache: str = "", tokenizer_folder: str = ""
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context limit. Set `cache` to persist the counts."""
    tokenizer = tokenizer_path(COUNTING_TOKENIZER, tokenizer_folder)
    counts = count_tokens(
        scan(spark, source, "documents"),
        tokenizer,
        cache or make_temp_path(spark, "token-counts"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return the exact top-k neighbours by inner product for every fiftieth embedding, in fixed-point arithmetic."""
    embeddings = scan(spark, source, "embeddings")
    vectors = embeddings.select(
        "vec_id", to_fixed_point(F.col("embedding"), VECTOR_SCALE).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return top_inner_products(
        build_approximations(vectors, NEIGHBOURS), queries, NEIGHBOURS
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Decide whether to keep each page using the site rules, falling back to rules mined from the labelled pages.

    The last number in a page's URL path is its document id. A page is unwanted if that document is labelled toxic or
    low quality.
    """
    pages = scan(spark, source, "pages")
    doc_id = F.regexp_extract(
        url_path(F.col("url")), r"/([0-9]+)[^/0-9]*/?$", 1
    ).try_cast("bigint")
    labels = scan(spark, source, "labels").selectExpr(
        "doc_id", "toxic = 1 or quality = 0 as unwanted"
    )
    pages_with_doc_id = pages.select("page_id", "url", doc_id.alias("doc_id"))
    examples = salted_left_join(
        pages_with_doc_id, labels.dropna(), ["doc_id"], ["page_id"]
    )
    return judge_urls(pages, SITE_RULES, mine_rules(examples))


def repeated_passage_removal(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages repeated from earlier documents; return word counts and a digest of the remaining words."""
    digest = F.sha2(F.array_join(split_words(F.col("text")), " "), 256).alias(
        "kept_sha256"
    )
    return remove_repeats(scan(spark, source, "documents"), REPEAT_WORDS).select(
        "doc_id", "n_words", "n_removed", digest
    )


def export_token_ids(
    docs: DataFrame, folder: str = "", tokenizer_folder: str = ""
) -> DataFrame:
    """Write the documents as token files, then read back each document's offset, token count and checksum."""
    spark = docs.sparkSession
    folder = folder or make_temp_path(spark, "token-files")
    write_token_files(
        docs, folder, tokenizer_path(TRAINING_TOKENIZER, tokenizer_folder), END_ID
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_file_export(
    spark: SparkSession, source: str, folder: str = "", tokenizer_folder: str = ""
) -> DataFrame:
    """Run `export_token_ids` on all documents. Set `folder` to a new directory to keep the files."""
    return export_token_ids(scan(spark, source, "documents"), folder, tokenizer_folder)


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's benchmark contamination flag and its `leaks` as `item_id:start:end:edits`."""
    docs = scan(spark, source, "documents")
    leaks = F.sort_array(F.collect_list(F.struct("item_id", "start", "end", "edits")))
    spans = F.transform(
        leaks,
        lambda leak: F.concat_ws(":", leak.item_id, leak.start, leak.end, leak.edits),
    )
    leaks_by_doc = (
        find_leaks(docs, scan(spark, source, "benchmark"))
        .groupBy("doc_id")
        .agg(
            F.lit(True).alias("contaminated"),
            F.count("*").alias("n_items"),
            F.array_join(spans, ",").alias("leaks"),
        )
    )
    return lookup_join(docs.select("doc_id"), leaks_by_doc, ["doc_id"]).fillna(
        {"contaminated": False, "n_items": 0, "leaks": ""}
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of document ids held out for lexicon evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_lexicon(docs: DataFrame, source: str) -> Lexicon:
    """Fit a lexicon on the labelled documents, excluding the held-out set."""
    labels = scan(docs.sparkSession, source, "labels").filter(~is_held_out())
    return fit_lexicon(sample_labelled_examples(docs, labels))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = scan(spark, source, "documents")
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores = score_toxicity(docs, train_lexicon(docs, source))
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


QUERIES = {
    query.__name__: query
    for query in (
        source_mix,
        simhash_groups,
        secret_findings,
        document_token_counts,
        nearest_embeddings,
        url_verdicts,
        repeated_passage_removal,
        token_file_export,
        benchmark_leaks,
        toxicity_scores,
    )
}
