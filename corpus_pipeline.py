"""Preprocess raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but the last
return the retained documents with the input schema. Null and empty texts pass the filters, form a single duplicate
group, and are packed as a single end token. Deduplication also drops repeated rows and rows with a null id. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from linkrank.llm import queries
from linkrank.llm.decontamination import find_contamination
from linkrank.llm.line_dedup import drop_repeated_lines
from linkrank.llm.packing import pack_chunks
from linkrank.llm.simhash import drop_near_duplicates
from linkrank.llm.toxicity import score_toxicity
from linkrank.plans.lineage import StageChain


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    scored_df = score_toxicity(
        _wrap_row_in_struct(docs), queries.toxicity_model(spark, sf_dir)
    )
    return scored_df.filter(col("score") < queries.TOXICITY_THRESHOLD).select("row.*")


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and recompute ``n_chars`` for the modified texts."""
    deduped_df = drop_repeated_lines(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
        ),
        queries.COMMON_LINE_DOCUMENTS,
        keep_first=False,
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", expr("if(n_dropped > 0, length(text), row.n_chars)")
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    flagged_df = find_contamination(
        _wrap_row_in_struct(docs), queries.read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select("row.*")


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each tokenized document chunk a position in a training sequence."""
    return pack_chunks(queries.build_production_chunks(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's Parquet output is deleted once the next has been written."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    stage_chain = StageChain()
    for _, apply_stage in STAGES:
        docs = stage_chain.advance(apply_stage(spark, docs, sf_dir))
    return docs


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with columns added by an operator."""
    return docs.select("text", struct("*").alias("row"))
