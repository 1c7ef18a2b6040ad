"""Track the validity periods of triples (SCD Type 2) for point-in-time reads and ranking of the graph."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from linkrank.operators.changes import valid_changes
from linkrank.operators.triples import POSITIONS, drop_incomplete_triples
from linkrank.plans.lineage import checkpoint
from linkrank.plans.ordering import add_row_number_per_group
from linkrank.plans.skew import join_broadcast_or_salted
from linkrank.sources.versions import SnapshotTable

_PERIODS_SCHEMA = "s string, p string, o string, period_no int, valid_from timestamp, valid_to timestamp"


class TripleHistory:
    """A table of each triple's maximal validity periods, as half-open intervals ``[valid_from, valid_to)``.

    A null ``valid_from`` means the triple predates the change feed. A null ``valid_to`` means it is still current.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._table = SnapshotTable(spark, root, _PERIODS_SCHEMA)

    def build(self, triples: DataFrame, changes: DataFrame) -> None:
        """Rebuild the history from an initial snapshot and its change feed. Only triples in the feed are sorted."""
        key_cols = list(POSITIONS)
        triples = drop_incomplete_triples(triples)
        grouped_changes = valid_changes(changes).groupBy(*key_cols, "changed_at")
        states = checkpoint(
            grouped_changes.agg(expr("max_by(op = 'add', change_id) AS present"))
        )
        changed_keys = checkpoint(states.select(key_cols).distinct())
        initial_states = (
            join_broadcast_or_salted(triples, changed_keys, key_cols, "left_semi")
            .distinct()
            .withColumn("present", lit(True))
        )
        changed = _build_validity_periods(
            checkpoint(states.unionByName(initial_states, allowMissingColumns=True))
        )
        unchanged = (
            triples.distinct()
            .join(changed_keys, key_cols, "left_anti")
            .withColumn("period_no", lit(1))
        )
        self._table.publish(changed.unionByName(unchanged, allowMissingColumns=True))

    def periods(self) -> DataFrame:
        """Return ``(s, p, o, period_no, valid_from, valid_to)``, numbered chronologically from 1 for each triple."""
        return self._table.read()

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the ``(s, p, o)`` triples valid at ``timestamp``, including changes made at exactly that time."""
        start = col("valid_from")
        end = col("valid_to")
        is_valid = (start.isNull() | (start <= lit(timestamp))) & (
            end.isNull() | (end > lit(timestamp))
        )
        return self.periods().filter(is_valid).select(*POSITIONS)


def _build_validity_periods(states: DataFrame) -> DataFrame:
    """Build validity periods from state transitions, which alternately open and close a period.

    Consecutive rows are matched with a self-join on row number instead of a window function, so a frequently changing
    triple (a hot key) is spread across tasks.
    """
    keyed = states.select(struct(*POSITIONS).alias("triple"), "changed_at", "present")
    numbered = checkpoint(add_row_number_per_group(keyed, "triple", ["changed_at"]))
    previous = numbered.selectExpr(
        "triple", "position + 1 AS position", "present AS was_present"
    )
    transitions = numbered.join(previous, ["triple", "position"], "left").filter(
        "present != coalesce(was_present, false)"
    )
    return (
        add_row_number_per_group(
            checkpoint(transitions.select(keyed.columns)), "triple", ["changed_at"]
        )
        .groupBy("triple", expr("int((position + 1) div 2) AS period_no"))
        .agg(
            expr("max(if(present, changed_at, NULL)) AS valid_from"),
            expr("max(if(present, NULL, changed_at)) AS valid_to"),
        )
        .select("triple.*", "period_no", "valid_from", "valid_to")
    )
