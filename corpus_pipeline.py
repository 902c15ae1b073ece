"""Pipeline from raw documents to packed training sequences: filter, deduplicate, tokenise and pack.

Each stage consumes the output of the previous one. All but the last preserve the input schema and recompute
``n_chars`` where the text has changed. Rows with a null ``doc_id`` are dropped and the rest are deduplicated by
``doc_id``.

``python corpus_pipeline.py publish_corpus --data-dir <folder> --out-dir <folder>`` persists every stage's output and
can resume after an interruption.
"""

import logging
import sys
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.cli import main
from gridtally.execution import scratch_scope, repartition_small_scan
from gridtally.filesystem import Location
from gridtally.llm.jobs import END_ID, PACKING_TOKENIZER, SEQUENCE_TOKENS
from gridtally.llm.language_id import identify_languages, train_language_model
from gridtally.llm.line_frequency import judge_documents, remove_lines
from gridtally.llm.near_duplicates import near_duplicate_classes
from gridtally.llm.packing import split_into_pieces, pack_pieces
from gridtally.llm.repeated_passages import remove_repeated_passages
from gridtally.llm.tables import (
    deduplicate_by_key,
    read_table,
    successive_tables,
    table_path,
)
from gridtally.llm.vocabulary import load_vocabulary
from gridtally.sinks.store import Store

logger = logging.getLogger("gridtally.corpus_pipeline")

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Minimum fraction of a document that must be confidently identified as known languages.
MIN_LANGUAGE_COVERAGE = 0.5


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop null, short, repetitive or mostly boilerplate documents."""
    docs = _prepare_documents(docs)
    passed_docs = judge_documents(docs).filter("kept").select("doc_id", "removed_lines")
    return _replace_text(
        docs.join(passed_docs, "doc_id"),
        remove_lines(F.col("text"), F.col("removed_lines")),
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not mainly in the languages found in ``lang``, and fill null ``lang`` values.

    Documents that mix known languages are kept. If no document has a language label there is no training data, and
    only texts without any letters are dropped.
    """
    docs = _prepare_documents(docs)
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    identified_docs = identify_languages(docs, model).filter(
        F.col("coverage") >= MIN_LANGUAGE_COVERAGE
    )
    return identified_docs.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster. Null and blank texts are always kept."""
    docs = _prepare_documents(docs)
    return docs.join(
        near_duplicate_classes(docs).filter("NOT kept").select("doc_id"),
        "doc_id",
        "left_anti",
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that occur in an earlier document, and drop documents this leaves blank."""
    deduped = remove_repeated_passages(
        repartition_small_scan(docs), whole_characters=True, carry=["lang", "source"]
    )
    text = F.col("kept").cast("string")
    return _replace_text(
        deduped.filter((F.size("spans") == 0) | text.rlike(r"\S")), text
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids``, ``sequence_id`` and ``offset`` in that sequence."""
    pieces = split_into_pieces(
        repartition_small_scan(docs),
        load_vocabulary(PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        END_ID,
    )
    packed = pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Each reads the previous stage's Parquet output.

    A stage's input and scratch tables are deleted once its output is written, so the shared directory never holds
    more than two copies of the corpus.
    """
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with successive_tables(spark) as replace_table:
        for _, stage in cleaning_stages:
            with scratch_scope(spark):
                docs = replace_table(stage(spark, docs, sf_dir))
        # Packing materializes the pieces in its own table, which outlives these intermediate tables.
        return packing_stage(spark, docs, sf_dir)


def publish_corpus(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Persist the output of every stage and return each ``stage`` with its ``row_count`` and ``path``.

    A stage is recorded in the ``manifest`` once its table is complete. A rerun resumes at the first stage whose table
    is missing or whose input has changed. Each attempt writes to a new directory and leaves earlier ones untouched.
    """
    store = Store(spark, out_dir, "publish_corpus")
    path = table_path(data_dir, "documents")
    summary = []
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"there is no table at {path}")
    for name, stage in STAGES:
        marker = store.note(f"manifest/{name}")
        input_fingerprint = [path, *Location(spark, path).fingerprint()]
        manifest = marker.read()
        if (
            manifest
            and manifest["input"] == input_fingerprint
            and store.is_complete(manifest["table"])
        ):
            logger.info("%s is up to date", name)
        else:
            manifest = {
                "input": input_fingerprint,
                "table": f"{name}/{uuid.uuid4().hex}",
            }
            with scratch_scope(spark):
                store.write(
                    manifest["table"],
                    stage(spark, spark.read.parquet(path), data_dir),
                    rebalance=False,
                )
            marker.post(manifest)
        path = store.path(manifest["table"])
        summary.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(summary, "stage string, row_count bigint, path string")


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return repartition_small_scan(deduplicate_by_key(docs, *COLUMNS))


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    return (
        docs.withColumn("text", text)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*COLUMNS)
    )


if __name__ == "__main__":
    sys.exit(main(jobs={"publish_corpus": publish_corpus}))
