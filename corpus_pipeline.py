"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. All
but the last return the retained rows with the input columns. Every stage accepts null and empty
texts, duplicate rows, extra columns and empty input. A very long text is processed in a single
task; see each stage's operator for the memory cost.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.llm import decontamination, near_duplicates, packing, quality, surrogates
from peerlake.llm.frames import unwrap
from peerlake.llm.queries import (
    SECRET_SETTING,
    TRIAL_SECRET,
    read_corpus_table,
    get_surrogate_secret,
)
from peerlake.session import build_session
from peerlake.sources import files
from peerlake.sources.scratch import scratch_path, temporary_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts count as too short."""
    return quality.filter_by_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping each group's lowest id and all texts with no words."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and update `n_chars` for changed texts. No rows are dropped."""
    wrapped = docs.select(
        F.struct("*").withField("text", F.lit("")).alias("doc"), "text"
    )
    replaced = surrogates.replace_personal_data(wrapped, get_surrogate_secret(spark))
    changes = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        is_changed = F.size("replaced_kinds") > 0
        changes["n_chars"] = F.when(is_changed, F.length("text")).otherwise(
            F.col("doc.n_chars")
        )
    return unwrap(replaced, "doc", **changes)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens and EOS token into sequences. A null text yields only EOS."""
    return packing.plan_sequences(packing.count_tokens(docs))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each stage reads the previous stage's Parquet output.

    Tables are written to `<output>/<stage name>`. Without `output`, they last only until the
    application exits.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    output = output or scratch_path(spark, "stages")
    for name, stage in STAGES:
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(files.join(output, name))
        docs = spark.read.parquet(files.join(output, name))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of every stage")
    arguments = parser.parse_args()
    session = build_session()
    if get_surrogate_secret(session) in ("", TRIAL_SECRET):
        parser.error(f"set {SECRET_SETTING}, or anyone could trace the surrogates back")
    run(session, arguments.corpus, arguments.output)
