"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage is called as ``stage(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` Parquet tables. Every stage except the last returns the retained rows with the input columns. Null and
empty texts are treated as clean and pass every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import drop_contaminated
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.queries import read_table
from starmart.llm.secrets import redacted
from starmart.llm.tokenizer import Tokenizer
from starmart.llm.toxicity.classifier import drop_toxic, fit_toxicity
from starmart.sources.scratch import Scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and their labels, then drop the documents it flags."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs, Scratch(spark, "near-duplicates"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or the whole of a shorter item."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), Scratch(spark, "contaminated")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``, if present, for the texts that changed."""
    updates = {"text": redacted(F.col("text"))}
    if "n_chars" in docs.columns:
        length = F.length(updates["text"]).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(updates["text"] != F.col("text"), length).otherwise(
            F.col("n_chars")
        )
    return docs.withColumns(updates)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document, or each chunk of a long document, a position in a training sequence."""
    return pack_documents(docs, Tokenizer(), Scratch(spark, "packing"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with Scratch(spark, "stages") as stage_scratch:
        for _, stage in cleaning_stages:
            docs = stage_scratch.keep(stage(spark, docs, sf_dir))
        return Scratch(spark, "corpus").keep(last_stage(spark, docs, sf_dir))
