"""Jobs that run the corpus operators on a directory with the ``documents``, ``labels`` and ``benchmark`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    sha2,
    size,
    sort_array,
    transform,
)

from loanloom.llm.bpe import encode_and_decode
from loanloom.llm.corpus import in_fold, read_table
from loanloom.llm.decontamination import find_contamination
from loanloom.llm.jaccard import find_duplicate_components
from loanloom.llm.language import identify_languages, train_language_model
from loanloom.llm.licence_scan import find_licences
from loanloom.llm.quality import score_quality, train_quality_model
from loanloom.llm.search import build_index, search
from loanloom.llm.secret_scan import BASE_RULES, find_secrets
from loanloom.llm.token_counts import (
    max_prefix_length,
    count_prefix_tokens,
    total_tokens,
)
from loanloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from loanloom.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from loanloom.sources.scratch import compute_and_materialize

ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for each document whose id is divisible by 50, using its full text as the query."""
    docs = read_table(spark, tables_dir, "documents")
    queries = docs.filter("doc_id % 50 = 0").select(
        col("doc_id").alias("query_id"), "text"
    )
    return compute_and_materialize(
        spark, lambda: search(build_index(docs), queries, k=10)
    )


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per-document counts of the three base secret kinds, a digest of their spans, and the spans of all kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def licence_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's licences, their most restrictive category, and the ids of the matched sentences."""
    findings = find_licences(read_table(spark, tables_dir, "documents"))
    return findings.withColumns(
        {name: array_join(name, ",") for name in ("licences", "sentence_ids")}
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its connected component at a Jaccard threshold of 0.75."""
    return find_duplicate_components(read_table(spark, tables_dir, "documents"))


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language. One of four folds is ``held_out`` from training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. One of three folds is ``held_out`` from the labels."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold(3, 1)
    model = train_quality_model(
        docs, _read_labels(spark, tables_dir, "quality").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return encode_with_digests(read_table(spark, tables_dir, "documents")).drop(
        "packed_ids"
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a count and digest of matched items."""
    contamination = find_contamination(
        read_table(spark, tables_dir, "documents"),
        read_table(spark, tables_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic. One of five folds is ``held_out`` from the labels."""
    docs = read_table(spark, tables_dir, "documents")
    return _select_predictions(
        score_toxicity(docs, build_toxicity_model(spark, docs, tables_dir)),
        _is_toxicity_holdout(),
    )


def token_budgets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds 1,024 tokens, and how many characters fit."""
    vocabulary = Vocabulary(resolve_tokenizer_path(COUNTING_TOKENIZER))
    return count_prefix_tokens(
        read_table(spark, tables_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        "n_bytes",
        total_tokens().alias("n_tokens"),
        (total_tokens() > CONTEXT_TOKENS).alias("over_limit"),
        max_prefix_length(CONTEXT_TOKENS).cast("long").alias("chars_within_limit"),
    )


def build_toxicity_model(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> ToxicityModel:
    """Train a toxicity classifier on ``docs`` and the ``labels`` table, holding out one of five folds for testing."""
    return train_toxicity_model(
        docs, _read_labels(spark, tables_dir, "toxic").filter(~_is_toxicity_holdout())
    )


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, SHA-256 digests of the packed ids and decoded text, and ``packed_ids``."""
    encoded = encode_and_decode(
        docs, Vocabulary(resolve_tokenizer_path(ENCODING_TOKENIZER))
    )
    digests = sha2("packed_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests, "packed_ids")


def _is_toxicity_holdout() -> Column:
    return in_fold(5, 0)


def _read_labels(spark: SparkSession, tables_dir: str, label_column: str) -> DataFrame:
    return read_table(spark, tables_dir, "labels").select(
        "doc_id", col(label_column).alias("label")
    )


def _select_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
