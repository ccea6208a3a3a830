"""From raw documents to packed token sequences: the stages of a training corpus.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; :func:`run` writes
the result of each as Parquet below the session's shared folder and reads it
again, so a later stage never depends on the executors of an earlier one.

The stages tell rows apart by doc_id.  :func:`run` therefore gives each row a number
of its own in the order of the ids, which may be missing or repeated, and returns
the original ids.  Missing values, empty texts and additional columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.llm import decontaminate, jaccard, lines, packing, toxicity
from atlaspark.llm.tokens import vocabulary_path
from atlaspark.session import new_work_dir


def _free(docs: DataFrame, *names: str) -> list[str]:
    """The names, with underscores in front where ``docs`` has such a column."""
    taken = {name.lower() for name in docs.columns}
    depth = next(k for k in range(len(taken) + 1) if not any("_" * k + name in taken for name in names))
    return ["_" * depth + name for name in names]


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*(f"`{name}`" for name in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    (score,) = _free(docs, "_toxicity")
    scored = toxicity.score(docs, toxicity.trained_on_labels(spark, sf_dir), output=score)
    return scored.filter(F.col(score) < toxicity.THRESHOLD).select(*(f"`{name}`" for name in docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the runs of lines that an earlier one has.

    A document of which no word is left was a copy and goes; one that had no word
    before stays.  ``n_chars`` follows the text.
    """
    changed_id, changed_key, text, text_key = _free(docs, "_id", "_key", "_text", "_text_key")
    kept = lines.drop_repeated_lines(docs).filter("n_removed > 0").dropDuplicates(["doc_id", "text_key"])
    kept = kept.select(F.col("doc_id").alias(changed_id), F.col("text_key").alias(changed_key), F.col("text").alias(text))
    keyed = lines.with_text_key(docs, text_key)
    joined = keyed.join(kept, (F.col("doc_id") == F.col(changed_id)) & (F.col(text_key) == F.col(changed_key)), "left")
    same = F.col(changed_id).isNull()
    joined = joined.filter(same | F.col(text).rlike("[^\\x20\\x09-\\x0D]"))
    changed = {"text": F.coalesce(text, "text"), "n_chars": F.when(same, F.col("n_chars")).otherwise(F.length(text))}
    return joined.select(*(changed[name].alias(name) if name in changed else F.col(f"`{name}`") for name in docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id."""
    groups = jaccard.similar_documents(docs)
    return _without(docs, groups.filter("doc_id <> component_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return _without(docs, decontaminate.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "pipeline")
    # numbers follow the sorted partitions; they are written once, so that they stay
    (given_id,) = _free(docs, "_given_id")
    ordered = docs.withColumn(given_id, F.col("doc_id")).orderBy("doc_id", F.xxhash64("text"))
    ordered.withColumn("doc_id", F.monotonically_increasing_id()).write.parquet(f"{folder}/numbered")
    docs = numbered = spark.read.parquet(f"{folder}/numbered")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    given = docs.drop(given_id).join(numbered.select("doc_id", given_id), "doc_id")
    return given.select(*(F.col(given_id).alias(name) if name == "doc_id" else F.col(f"`{name}`") for name in docs.columns if name != given_id))
