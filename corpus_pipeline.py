"""Corpus pipeline from raw documents to training sequences: quality filtering, deduplication and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last preserve the input columns, whatever their names. Every
stage handles very long texts without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from riskloom.llm.packing import PACKING_TOKENIZER, SEQUENCE_TOKENS, pack_documents
from riskloom.llm.quality import RiskPolicy, keep_good_documents
from riskloom.llm.repeated_spans import REPEAT_WORDS, remove_repeated_spans
from riskloom.llm.simhash import MAX_BIT_DISTANCE, SHINGLE_WORDS, drop_near_duplicates
from riskloom.llm.tokens import END_ID, get_tokenizer_path
from riskloom.runtime import fingerprint
from riskloom.sources.folders import Folder

ORIGIN_FILE = "_origin.json"
# Settings that each stage's output depends on, in addition to its input.
SETTINGS = {
    "quality_rules": RiskPolicy(),
    "simhash_near_dedup": (SHINGLE_WORDS, MAX_BIT_DISTANCE),
    "substring_dedup": REPEAT_WORDS,
    "packing": (PACKING_TOKENIZER, END_ID, SEQUENCE_TOKENS),
}


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the thresholds certified against the ``labels`` table.

    Null and empty texts are dropped. Duplicate rows are all kept or all dropped, and null ids get no special handling.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return keep_good_documents(docs, labels)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group.

    Null ids sort last, and identical rows are kept once. Null and empty texts form one group, so one of them is kept.
    """
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate text spans and update ``n_chars``. A document is dropped only if all its words are removed.

    Null and empty texts pass through unchanged, and ids are ignored. Spans shared by duplicate rows count as repeats.
    """
    deduped_df = remove_repeated_spans(docs, REPEAT_WORDS)
    result_df = deduped_df.where(
        (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    ).select("document.*")
    if "n_chars" not in docs.columns:
        return result_df
    return result_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return one row per chunk, with its token ids and their checksum.

    A null or empty text yields only the end token. Duplicate rows and rows with a null id are all packed.
    """
    chunks = pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def _file_fingerprint(df: DataFrame) -> list[int]:
    """Fingerprint a table from its file metadata, without reading any data columns."""
    return fingerprint(
        df.select(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )
    )


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage writes Parquet to a folder named after it, under ``out`` or the session's shared folder, and the next
    stage reads it back. Given the same ``out``, an interrupted run resumes after its last completed stage. A stage is
    recomputed if the input files, its settings or the upstream stage have changed.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    folder = Folder.at(spark, out)
    source = [_file_fingerprint(docs), _file_fingerprint(labels)]
    for name, stage in STAGES:
        lineage = {"source": source, "settings": repr(SETTINGS[name])}
        version = (folder / name).find_current()
        if version is None or version.read_document(ORIGIN_FILE) != lineage:
            with (folder / name).new_version() as version:
                stage(spark, docs, sf_dir).write.parquet(version.path)
                version.write_document(ORIGIN_FILE, lineage)
        docs = spark.read.parquet(version.path)
        source = version.name
    return docs
