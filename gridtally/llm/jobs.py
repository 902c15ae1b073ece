"""Jobs that run the corpus operators on the tables in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.byte_bpe import decode_documents, encode_documents
from gridtally.llm.embedding_duplicates import embedding_duplicates
from gridtally.llm.language_id import identify_languages, train_language_model
from gridtally.llm.line_frequency import judge_documents
from gridtally.llm.near_duplicates import Similarity, near_duplicate_classes
from gridtally.llm.packing import split_into_pieces, pack_pieces
from gridtally.llm.quotations import format_conversations, link_replies
from gridtally.llm.repeated_passages import remove_repeated_passages
from gridtally.llm.tables import read_documents, read_table
from gridtally.llm.token_counts import count_tokens
from gridtally.llm.toxicity import score_toxicity, train_toxicity_model
from gridtally.llm.vocabulary import load_vocabulary

SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = PACKING_TOKENIZER,
    capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum of its token ids."""
    pieces = split_into_pieces(
        read_documents(spark, data_dir), load_vocabulary(tokenizer), capacity, END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def threaded_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as chat text, in reply order and with quotations removed."""
    return format_conversations(
        link_replies(read_table(spark, data_dir, "conversations"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages. A fifth of the labels is held out of training."""
    docs = read_documents(spark, data_dir)
    held_out = _fold(5) == 0
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "passages"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer: str = "byte_bpe_50k.tiktoken"
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    vocabulary = load_vocabulary(tokenizer)
    encoded = encode_documents(read_documents(spark, data_dir), vocabulary)
    return decode_documents(encoded, vocabulary, "offsets").select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passage_report(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 50
) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a digest of the remaining text."""
    return remove_repeated_passages(read_documents(spark, data_dir), min_bytes).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans. A quarter of the documents is held out of training."""
    docs = read_documents(spark, data_dir)
    held_out = _fold(4) == 2
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def embedding_components(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.95
) -> DataFrame:
    """Return each embedding's near-duplicate count, its connected component, and whether deduplication keeps it."""
    return embedding_duplicates(read_table(spark, data_dir, "embeddings"), threshold)


def duplicate_classes(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicate documents by five-word shingles and flag the one to keep in each cluster."""
    return near_duplicate_classes(
        read_documents(spark, data_dir), Similarity(threshold)
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = "word_bpe_49k.json",
    limit: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    token_counts = count_tokens(
        read_documents(spark, data_dir), load_vocabulary(tokenizer)
    )
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, its source's boilerplate lines in it, and whether it is kept."""
    return judge_documents(read_documents(spark, data_dir))


def _fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


JOBS = {
    job.__name__: job
    for job in (
        quality_verdicts,
        document_languages,
        toxicity_scores,
        duplicate_classes,
        embedding_components,
        repeated_passage_report,
        threaded_conversations,
        token_round_trip,
        document_token_counts,
        packed_pieces,
    )
}
