"""Keyword search over page text, with results ordered by rank."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
)

from linkrank.functions.iris import composed
from linkrank.functions.terms import format_iri, is_literal, literal_text
from linkrank.operators.triples import drop_incomplete_triples
from linkrank.plans.lineage import staged
from linkrank.plans.ordering import add_row_number_per_group
from linkrank.plans.skew import join_skewed
from linkrank.sources.versions import SnapshotTable

_WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]++"
_POSTINGS_SCHEMA = (
    "word string, position bigint, node string, rank double, n_occurrences bigint"
)


class SearchIndex:
    """An inverted index from words to pages. Postings are numbered by descending rank, with unranked pages last.

    Words are runs of letters, marks and digits, normalized to composed Unicode form and lowercased. The table is
    globally sorted by word, so lookups can skip files using their statistics, while a frequent word can still span
    many files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._table = SnapshotTable(spark, root, _POSTINGS_SCHEMA)

    def build(
        self, triples: DataFrame, text_predicates: Sequence[str], ranks: DataFrame
    ) -> None:
        """Rebuild the index from the literal objects of ``text_predicates``. Triples are deduplicated first."""
        is_text = col("p").isin(
            [format_iri(predicate) for predicate in text_predicates]
        ) & is_literal(col("o"))
        words = (
            drop_incomplete_triples(triples)
            .filter(is_text)
            .distinct()
            .select("s", _words(literal_text(col("o"))))
        )
        by_page_and_word = words.groupBy(expr("s AS node"), lower("word").alias("word"))
        word_counts = by_page_and_word.agg(expr("count(*) AS n_occurrences"))
        with staged(word_counts) as postings, staged(
            join_skewed(postings, ranks, "node", "left")
        ) as ranked:
            numbered = add_row_number_per_group(
                ranked, "word", [desc_nulls_last("rank"), "node"]
            )
            self._table.publish(numbered.orderBy("word", "position"))

    def postings(self) -> DataFrame:
        """Return all postings as ``(word, position, node, rank, n_occurrences)``."""
        return self._table.read()

    def look_up(self, keywords: str) -> DataFrame:
        """Return the postings for the words in ``keywords``."""
        query_words = (
            self._spark.range(1)
            .select(_words(lit(keywords)))
            .select(lower("word"))
            .collect()
        )
        return self.postings().filter(
            col("word").isin([word for (word,) in query_words])
        )


def _words(text: Column) -> Column:
    return explode(regexp_extract_all(composed(text), lit(_WORD_PATTERN), 0)).alias(
        "word"
    )
