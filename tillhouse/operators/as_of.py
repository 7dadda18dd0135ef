"""Point-in-time (as-of) joins to an SCD Type 2 dimension.

Each row is equi-joined to its member's history, from which the matching version is selected. Long
histories are first pruned to at most two candidates per distinct date, bounding the work per row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.best import first_per_key, greatest_per_key
from tillhouse.operators.lookup import lookup
from tillhouse.storage.scratch import materialize


@dataclass(frozen=True)
class DimensionVersions:
    """An SCD Type 2 dimension whose versions have an ``effective_date`` and ``expiry_date``.

    Attributes:
        rows: one row per version.
        member: the natural key column, in both the dimension and the fact rows.
        key: the surrogate key column that identifies a version.
        short_history: the maximum number of versions packed into one row. Does not affect results.
    """

    rows: DataFrame
    member: str
    key: str
    short_history: int = 64

    def join_as_of(
        self, facts: DataFrame, date_col: str, spread_by: Sequence[str]
    ) -> DataFrame:
        """Add the matching version's key and attributes, and a ``match_type``, to each fact row.

        A version is ``valid`` from its effective date (inclusive) to its expiry date (exclusive).
        Overlaps resolve to the latest effective date, then the highest key. A date before all
        versions matches the ``earliest``. Other rows get nulls. No rows are duplicated or dropped.
        """
        history = F.col("_history")
        as_of = F.col(date_col)
        valid = F.try_element_at(
            F.filter(history, lambda v: _is_effective_on(v, as_of)), F.lit(-1)
        )
        version = F.when(as_of < history[0]["effective_date"], history[0]).otherwise(
            valid
        )
        joined = self._with_histories(facts, date_col, spread_by).withColumn(
            "_version", version
        )
        is_effective = F.col("_version.effective_date") <= as_of
        return joined.select(
            *facts.columns,
            *(
                F.col("_version")[name].alias(name)
                for name in (self.key, *self._attributes())
            ),
            F.when(is_effective, "valid")
            .when(~is_effective, "earliest")
            .alias("match_type"),
        )

    def _with_histories(
        self, facts: DataFrame, date_col: str, spread_by: Sequence[str]
    ) -> DataFrame:
        """Add ``_history``: a small sorted array of versions that includes the match, if any."""
        version_counts = self.rows.groupBy(self.member).count()
        long_history_keys = version_counts.where(
            F.col("count") > self.short_history
        ).select(self.member)
        if long_history_keys.isEmpty():
            return lookup(
                facts, {self.member: self._packed(self.rows, "_history")}, spread_by
            )

        key_lookup = {self.member: materialize(long_history_keys)}
        short_histories = lookup(self.rows, key_lookup, [self.key], "left_anti")
        long_histories = lookup(self.rows, key_lookup, [self.key], "left_semi")
        dates = (
            lookup(facts, key_lookup, spread_by, "left_semi")
            .select(self.member, date_col)
            .distinct()
        )
        candidates = self._candidates(long_histories, materialize(dates), date_col)
        histories = {
            self.member: self._packed(short_histories, "_whole"),
            (self.member, date_col): materialize(
                self._packed(candidates, "_narrowed", date_col)
            ),
        }
        history = F.coalesce("_whole", "_narrowed")
        return lookup(facts, histories, spread_by).withColumn("_history", history)

    def _candidates(
        self, versions: DataFrame, dates: DataFrame, date_col: str
    ) -> DataFrame:
        """Return the earliest version and the latest valid one, if any, per member and date.

        Only distinct dates and distinct periods are joined, so the work per member is bounded by
        the date range rather than the row count.
        """
        period_cols = ["effective_date", "expiry_date"]
        order_cols = ["effective_date", self.key]
        periods = greatest_per_key(versions, [self.member, *period_cols], [self.key])
        joined = lookup(periods, {self.member: dates}, [self.key], "inner")
        valid = joined.where(_is_effective_on(F.struct(*period_cols), F.col(date_col)))
        earliest = dates.join(
            first_per_key(versions, [self.member], order_cols), self.member
        )
        return greatest_per_key(valid, [self.member, date_col], order_cols).unionByName(
            earliest
        )

    def _packed(
        self, versions: DataFrame, output_col: str, *extra_keys: str
    ) -> DataFrame:
        version = F.struct(
            "effective_date", self.key, "expiry_date", *self._attributes()
        )
        sorted_versions = F.sort_array(F.collect_list(version))
        return versions.groupBy(self.member, *extra_keys).agg(
            sorted_versions.alias(output_col)
        )

    def _attributes(self) -> list[str]:
        scd_cols = (self.member, self.key, "effective_date", "expiry_date")
        return [name for name in self.rows.columns if name not in scd_cols]


def _is_effective_on(version: Column, as_of: Column) -> Column:
    return (version["effective_date"] <= as_of) & (as_of < version["expiry_date"])
