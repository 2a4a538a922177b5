"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and writes what it
keeps itself, so a lost executor or a restart costs one stage at most:

1. ``toxicity`` drops documents whose score is 0.5 or more;
2. ``near_duplicates`` keeps the first document of each SimHash class;
3. ``repeated_text`` cuts byte strings of 100 or more that occur earlier;
4. ``packing`` packs what is left into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm import packing, repeated_spans, simhash_classes, toxicity
from orderstar.llm.numbering import numbered_documents
from orderstar.sources.readers import read_table
from orderstar.sources.storage import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with a toxicity below 0.5. The model is fitted on the labelled source documents."""
    model = toxicity.fit_toxicity(read_table(spark, source_dir, "documents"),
                                  read_table(spark, source_dir, "labels"))
    others = [c for c in docs.columns if c != "text"]
    scored = toxicity.score_toxicity(docs.select("text", F.struct(*others).alias("doc")), model)
    return scored.where("toxicity < 0.5").select(
        [F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each SimHash class: the one with the smallest doc_id.

    Rows without a doc_id, or that share one, are documents of their own.
    """
    rows, _ = numbered_documents(docs)
    classes = simhash_classes.simhash_classes(
        rows.select(F.col("row").alias("doc_id"), "doc.text"))
    kept = classes.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def cut_repeated_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the strings that occur earlier; those with nothing left go.

    ``n_chars`` follows the new text. Characters that a cut touches go as a whole.
    Rows without a doc_id, or that share one, are documents of their own.
    """
    rows, _ = numbered_documents(docs)
    cut = repeated_spans.remove_repeats(rows.select(F.col("row").alias("doc_id"), "doc.text"),
                                        whole_characters=True)
    joined = rows.join(cut.where("n_removed > 0").select(F.col("doc_id").alias("row"), "kept"),
                       "row", "left")
    text = F.col("kept").cast("string")
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    old, changed = F.col("doc"), F.col("kept").isNotNull()
    return joined.where(~changed | (F.length("kept") > 0)).select(
        [(F.when(changed, new[c]).otherwise(old[c]) if c in new else old[c]).alias(c)
         for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The pieces of the documents in sequences of 2048 ids."""
    return packing.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeated_text),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages on the documents of ``source_dir``, storing each stage's result."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
