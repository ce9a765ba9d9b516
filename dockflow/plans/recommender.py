"""The supply recommender, end to end, from raw snapshots to flagged days.

    snapshots -> hourly rentals (stored) -> features (stored) -> time split
      -> seasonal tree + local linear model per station (stored)
      -> hourly predictions -> daily unmet demand -> quality report (stored)
      -> flagged station-days (stored)

Every stored table is reused on a rerun unless ``recompute`` is set, so a
rerun after a lost executor or a later step's failure restarts from the last
complete table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import features as feat
from dockflow.operators import models, recommend
from dockflow.operators.rentals import hourly_rentals
from dockflow.plans.store import stored
from dockflow.sources.snapshots import load_snapshots


@dataclass(frozen=True)
class SplitBounds:
    """Train is ``dt < train_before``; test is ``test_after < dt < test_before``."""

    train_before: str
    test_after: str
    test_before: str


class Recommender:
    """One run of the recommender over the export at ``snapshots``.

    Each stored table is computed (or reused) at most once per instance and
    read back from storage, so later steps start from written tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        snapshots: str,
        out_dir: str,
        bounds: SplitBounds | Callable[[], SplitBounds],
        recompute: bool = False,
    ):
        """``bounds`` may be a function, called only when a split is needed."""
        self.spark = spark
        self.snapshots = snapshots
        self.out_dir = out_dir
        self._bounds = bounds
        self.recompute = recompute
        self._tables: dict[str, DataFrame] = {}

    @property
    def bounds(self) -> SplitBounds:
        if callable(self._bounds):
            self._bounds = self._bounds()
        return self._bounds

    @property
    def _split_tag(self) -> str:
        b = self.bounds
        return "split=" + "_".join(
            x.replace(" ", "T").replace(":", "") for x in (b.train_before, b.test_after, b.test_before)
        )

    def _stored(self, name: str, compute) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = stored(self.spark, f"{self.out_dir}/{name}", compute, self.recompute)
        return self._tables[name]

    @property
    def hourly_rentals(self) -> DataFrame:
        return self._stored("hourly_rentals", lambda: hourly_rentals(load_snapshots(self.spark, self.snapshots)))

    @property
    def features(self) -> DataFrame:
        return self._stored("features", lambda: feat.station_features(self.hourly_rentals))

    @property
    def split_rows(self) -> DataFrame:
        b = self.bounds
        return feat.time_split(self.features, b.train_before, b.test_after, b.test_before)

    def rows(self, split: str) -> DataFrame:
        b = self.bounds
        return feat.split_rows(self.features, split, b.train_before, b.test_after, b.test_before)

    @property
    def seasonal_tree(self) -> DataFrame:
        return self._stored(f"seasonal_tree/{self._split_tag}", lambda: models.fit_seasonal_tree(self.rows("train")))

    @property
    def local_linear(self) -> DataFrame:
        return self._stored(f"local_linear/{self._split_tag}", lambda: models.fit_local_linear(self.rows("train")))

    def scored(self, split: str) -> DataFrame:
        """Rows of one split with both predictions (stations lacking a model dropped)."""
        return models.score_with_models(self.rows(split), self.seasonal_tree, self.local_linear)

    @property
    def hourly_predictions(self) -> DataFrame:
        return self.scored("test").select("uid", "dt", "D", "rent_count", "global_prediction", "local_prediction")

    @property
    def daily_predictions(self) -> DataFrame:
        return recommend.daily_predictions(self.hourly_predictions)

    def quality_by(self, metric: str) -> DataFrame:
        """The quality report under a metric of ``recommend.METRICS``."""
        return self._stored(
            f"quality_report/{self._split_tag}/{metric}",
            lambda: recommend.quality_report(self.scored("train"), self.scored("test"), metric),
        )

    @property
    def quality_report(self) -> DataFrame:
        return self.quality_by("explained_variance")

    def flagged_station_days(
        self,
        count_threshold: float = recommend.DEFAULT_COUNT_THRESHOLD,
        pct_threshold: float = recommend.DEFAULT_PCT_THRESHOLD,
    ) -> DataFrame:
        return self._stored(
            f"flagged_station_days/{self._split_tag}/count={count_threshold}_pct={pct_threshold}",
            lambda: recommend.flagged_station_days(self.daily_predictions, count_threshold, pct_threshold),
        )
