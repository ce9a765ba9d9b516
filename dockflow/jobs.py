"""Ready-to-run jobs over a folder of tables.

Each job takes a session and a folder holding the project's tables as
``<name>.parquet`` (``station_snapshots``, ``crawl_pages``, ``day_archives``,
``snapshot_csv_lines``) and returns a DataFrame. Jobs that store results
write them below the session's ``spark.checkpoint.dir``, in a folder keyed by
the input folder, so reruns reuse them.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import features as feat
from dockflow.operators import boosting, clusters, history, models, network, positions, quality, recommend, rentals, supply, trips
from dockflow.plans import ingest, outlook, refresh
from dockflow.plans.recommender import Recommender, SplitBounds
from dockflow.plans.store import stored
from dockflow.session import configure, job_dir
from dockflow.sources import legacy_csv, pages
from dockflow.sources.snapshots import SNAPSHOT_COLUMNS, load_snapshots, read_raw_snapshots
from dockflow.streaming import jobs as streaming

# Split bounds for the crawled span the tables cover: train before the first
# bound, test strictly between the second and third. A shorter export that
# ends before the default training bound uses the short bounds.
DEFAULT_BOUNDS = SplitBounds("2024-04-08 00:00:00", "2024-04-08 00:00:00", "2024-04-17 00:00:00")
SHORT_BOUNDS = SplitBounds("2024-04-01 00:00:00", "2024-04-01 00:00:00", "2024-04-04 00:00:00")


def table(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def _snap(spark: SparkSession, tables: str) -> DataFrame:
    configure(spark)
    return load_snapshots(spark, table(tables, "station_snapshots"))


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    configure(spark)
    return read_raw_snapshots(spark, table(tables, "station_snapshots"))


def split_bounds(spark: SparkSession, tables: str) -> SplitBounds:
    """The default bounds, or the short ones for an export ending before them.

    The test is one pushed-down range probe (``limit(1)``), so Parquet
    statistics skip row groups instead of scanning the export for its end.
    """
    later = _raw(spark, tables).filter(F.col("dt") >= F.to_timestamp(F.lit(DEFAULT_BOUNDS.train_before)))
    return DEFAULT_BOUNDS if later.limit(1).count() else SHORT_BOUNDS


def recommender(spark: SparkSession, tables: str, bounds: SplitBounds | None = None, recompute: bool = False) -> Recommender:
    """The recommender over a folder of tables. Without ``bounds`` they follow
    from how far the export reaches; ``recompute`` ignores stored results."""
    configure(spark)
    return Recommender(
        spark,
        table(tables, "station_snapshots"),
        job_dir(spark, "recommender", tables),
        bounds or (lambda: split_bounds(spark, tables)),
        recompute,
    )


# Snapshots -------------------------------------------------------------------


def load_snapshots_job(spark, tables):
    return _snap(spark, tables)


def dedupe_snapshots(spark, tables):
    return quality.dedupe_snapshots(_raw(spark, tables))


def snapshot_value_errors(spark, tables):
    return quality.snapshot_value_errors(_raw(spark, tables))


def bike_sightings(spark, tables):
    return positions.bike_sightings(_snap(spark, tables))


def junk_bike_tokens(spark, tables):
    return quality.junk_bike_tokens(_snap(spark, tables))


def bike_count_mismatch(spark, tables):
    return quality.bike_count_mismatch(_raw(spark, tables))


def duplicate_sightings(spark, tables):
    return quality.duplicate_sightings(_snap(spark, tables))


def station_roster(spark, tables):
    return quality.station_roster(_raw(spark, tables))


def bike_roster(spark, tables):
    return quality.bike_roster(_snap(spark, tables))


def crawl_gaps(spark, tables):
    return quality.crawl_gaps(_raw(spark, tables))


def time_buckets(spark, tables):
    return quality.time_buckets(_raw(spark, tables))


def empty_station_crawls(spark, tables):
    return quality.empty_station_crawls(_snap(spark, tables))


def approx_distinct_bikes(spark, tables):
    return quality.approx_distinct_bikes(_snap(spark, tables))


# Positions and rentals -------------------------------------------------------


def crawl_clock(spark, tables):
    return positions.crawl_clock(_snap(spark, tables)).select("dt", "month", "next_dt")


def bike_time_grid(spark, tables):
    return positions.bike_time_grid(_snap(spark, tables))


def bike_station_pairs(spark, tables):
    return positions.bike_station_pairs(_snap(spark, tables))


def padded_positions(spark, tables):
    return positions.padded_positions(_snap(spark, tables))


def next_station(spark, tables):
    return positions.next_station(_snap(spark, tables))


def ordered_trajectories(spark, tables):
    """Every bike's places in order of time, for export or inspection."""
    return positions.ordered_trajectories(positions.bike_station_pairs(_snap(spark, tables)))


def rental_events(spark, tables):
    return positions.rental_events(_snap(spark, tables))


def hourly_rentals(spark, tables, recompute=False):
    """Hourly rentals, stored and reused (the recommender's first table)."""
    return recommender(spark, tables, recompute=recompute).hourly_rentals


def hourly_rentals_continuous(spark, tables):
    return rentals.hourly_rentals(_snap(spark, tables), scope="table")


def daily_rentals(spark, tables):
    return rentals.daily_rentals(hourly_rentals(spark, tables))


def hourly_rent_profile(spark, tables):
    return rentals.hourly_rent_profile(hourly_rentals(spark, tables))


def rental_quantiles(spark, tables):
    return rentals.rental_quantiles(hourly_rentals(spark, tables))


def lost_rentals(spark, tables):
    """Rentals missed while places stood empty, by weekday and hour."""
    return rentals.lost_rentals(_snap(spark, tables))


def hourly_availability(spark, tables, recompute=False):
    """Hourly availability, stored and reused."""
    raw = _raw(spark, tables)
    return stored(spark, job_dir(spark, "hourly_availability", tables), lambda: quality.hourly_availability(raw), recompute)


def station_occupancy(spark, tables):
    return quality.station_occupancy(hourly_availability(spark, tables))


def daily_top_stations(spark, tables):
    return rentals.daily_top_stations(hourly_rentals(spark, tables), 5)


def station_hour_panel(spark, tables):
    return quality.station_hour_panel(hourly_rentals(spark, tables), hourly_availability(spark, tables))


def bike_stays(spark, tables):
    return trips.bike_stays(_snap(spark, tables))


def bike_dwell_times(spark, tables):
    return trips.bike_dwell_times(trips.bike_stays(_snap(spark, tables)))


def station_flows(spark, tables):
    return trips.station_flows(_snap(spark, tables))


def station_usage_clusters(spark, tables, k=4):
    """Groups of stations whose bikes are rented at the same times of the week."""
    return clusters.usage_clusters(hourly_rentals(spark, tables), k)


def station_centrality(spark, tables, damping=network.DAMPING):
    """How much the network of rides depends on each place."""
    return network.station_centrality(station_flows(spark, tables), damping)


def stock_at_rental(spark, tables):
    """Every rental with the bikes and free racks last known at its place."""
    return supply.stock_at_rental(_raw(spark, tables), rental_events(spark, tables))


def time_to_empty(spark, tables):
    """How long each station's stock lasts from a given hour of day."""
    return supply.time_to_empty(_raw(spark, tables))


def nearby_stations(spark, tables, metres=1000.0):
    """Stations within walking distance, and how often these could help out."""
    return supply.nearby_stations(_raw(spark, tables), metres)


def station_versions(spark, tables):
    """Dated names and rack counts of every station, stored, with the rentals under each."""
    out = job_dir(spark, "station_versions", tables)
    versions = stored(spark, out, lambda: history.station_versions(_raw(spark, tables)), recompute=True)
    return history.rentals_by_version(versions, rental_events(spark, tables))


def distinct_bikes_by_period(spark, tables):
    """Distinct bikes per place and in all by week and month, from daily summaries."""
    out = job_dir(spark, "daily_bikes", tables)
    history.store_daily_bikes(_snap(spark, tables), out)
    return history.distinct_bikes_by_period(spark, out)


# Features --------------------------------------------------------------------


def calendar_features(spark, tables):
    return feat.calendar_features(hourly_rentals(spark, tables))


def trailing_sum(spark, tables):
    return feat.trailing_sum(hourly_rentals(spark, tables), 24)


def offset_rolling_sum(spark, tables):
    return feat.offset_rolling_sum(hourly_rentals(spark, tables), 48, 24)


def station_features(spark, tables, recompute=False):
    """The feature table, stored and reused."""
    return recommender(spark, tables, recompute=recompute).features


def time_split(spark, tables):
    return recommender(spark, tables).split_rows


def drop_incomplete(spark, tables):
    return feat.drop_incomplete(station_features(spark, tables))


def warmup_filter(spark, tables):
    return feat.warmup_filter(station_features(spark, tables), 168)


# Models and recommendations ----------------------------------------------------


def fit_seasonal_tree(spark, tables):
    return recommender(spark, tables).seasonal_tree.select("uid", "leaves", "train_rows", "train_abs_error")


def fit_local_linear(spark, tables):
    return recommender(spark, tables).local_linear


def grouped_fit(spark, tables):
    """Any estimator per station; here least squares on the three lagged sums."""
    train = recommender(spark, tables).rows("train")
    return models.grouped_fit(train, feat.LOCAL_FEATURES, models.LeastSquares)


def grouped_predict(spark, tables):
    """Score test rows with each station's estimator from :func:`grouped_fit`."""
    run = recommender(spark, tables)
    fitted = stored(
        spark,
        f"{run.out_dir}/grouped_least_squares/{run._split_tag}",
        lambda: models.grouped_fit(run.rows("train"), feat.LOCAL_FEATURES, models.LeastSquares),
    )
    return models.grouped_predict(run.rows("test"), fitted, feat.LOCAL_FEATURES, carry=("dt", "rent_count"))


def stations_without_model(spark, tables):
    return models.stations_without_model(recommender(spark, tables).split_rows)


def hourly_predictions(spark, tables):
    return recommender(spark, tables).hourly_predictions


def daily_predictions(spark, tables):
    return recommender(spark, tables).daily_predictions


def explained_variance(spark, tables):
    return recommend.explained_variance(recommender(spark, tables).hourly_predictions)


def mean_absolute_error(spark, tables):
    return recommend.mean_absolute_error(recommender(spark, tables).hourly_predictions)


def quality_report(spark, tables, metric="explained_variance", bounds=None, recompute=False):
    """Both models' quality by grain and split, under a metric of ``recommend.METRICS``."""
    return recommender(spark, tables, bounds, recompute).quality_by(metric)


def supply_recommendations(spark, tables, **thresholds):
    """Thresholds: ``count_threshold``, ``pct_threshold``."""
    return recommend.supply_recommendations(recommender(spark, tables).daily_predictions, **thresholds)


def flagged_station_days(spark, tables, bounds=None, recompute=False, **thresholds):
    return recommender(spark, tables, bounds, recompute).flagged_station_days(**thresholds)


def recommender_end_to_end(spark, tables, bounds=None, recompute=False, **thresholds):
    """Every recommender step; stores the quality report and flagged days."""
    run = recommender(spark, tables, bounds, recompute)
    run.quality_report
    return run.flagged_station_days(**thresholds)


def unmet_demand_by_hour(spark, tables):
    """At what weekday and hour each station needs its extra bikes."""
    return recommend.unmet_demand_by_hour(hourly_predictions(spark, tables))


def station_model_quality(spark, tables):
    """Each station's model quality under both metrics."""
    run = recommender(spark, tables)
    return recommend.station_model_quality(run.scored("train"), run.scored("test"))


def recommendation_summary(spark, tables):
    return recommend.recommendation_summary(recommender(spark, tables).flagged_station_days())


def recommendation_check(spark, tables, **thresholds):
    """Whether station-days picked for more bikes really ran empty more often.
    Thresholds: ``count_thresholds``, ``pct_threshold``."""
    flagged = recommender(spark, tables).flagged_station_days()
    return recommend.recommendation_check(flagged, empty_station_crawls(spark, tables), **thresholds)


def predictions_with_fallback(spark, tables):
    """Every test hour predicted, also at stations without training rows."""
    run = recommender(spark, tables)
    folder = f"{run.out_dir}/fallback/{run._split_tag}"
    tree = stored(spark, f"{folder}/tree", lambda: outlook.fit_fallback(run.rows("train"))[0])
    linear = stored(spark, f"{folder}/linear", lambda: outlook.fit_fallback(run.rows("train"))[1])
    return outlook.predictions_with_fallback(run.rows("test"), run.seasonal_tree, run.local_linear, (tree, linear))


def boosted_demand(spark, tables):
    """Hourly rentals of the test period, forecast by trees that all stations share."""
    run = recommender(spark, tables)
    return boosting.boosted_demand(run.rows("train"), run.rows("test"))


def _fitted(spark, folder, train, recompute=False):
    """Both station models learnt from ``train``, stored below ``folder``."""
    tree = stored(spark, f"{folder}/seasonal_tree", lambda: models.fit_seasonal_tree(train), recompute)
    return tree, stored(spark, f"{folder}/local_linear", lambda: models.fit_local_linear(train), recompute)


def next_day_supply(spark, tables, **thresholds):
    """Tomorrow's supply plan, stored anew on every run."""
    run, out = recommender(spark, tables), job_dir(spark, "next_day_supply", tables)
    fitted = _fitted(spark, out, run.features, recompute=True)
    return stored(spark, f"{out}/plan", lambda: outlook.next_day_supply(run.hourly_rentals, *fitted, **thresholds), recompute=True)


def rolling_backtest(spark, tables):
    """Model quality week by week, each week learnt only from earlier rows."""
    run = recommender(spark, tables)

    def week(monday):
        train, test = outlook.week_rows(run.features, monday)
        folder = f"{run.out_dir}/backtest/{monday:%Y%m%d}"
        fitted = _fitted(spark, folder, train, recompute=True)
        return stored(spark, f"{folder}/quality", lambda: outlook.week_quality(test, *fitted, monday), recompute=True)

    # Without a week to test, any Monday before the table gives no rows.
    return reduce(DataFrame.unionByName, map(week, outlook.backtest_weeks(run.features) or [datetime(1970, 1, 5)]))


def station_day_series(spark, tables, uid=None, day=None):
    """The plot data of a station's test day (``yyyy-MM-dd``); by default the
    one with the most predicted demand."""
    run = recommender(spark, tables)
    hourly = run.hourly_predictions
    if uid is not None and day is not None:
        return recommend.station_day_series(hourly, uid, day)
    top = (
        run.daily_predictions.orderBy(F.desc("global_prediction"), "uid", "D")
        .select("uid", "D")
        .limit(1)
        .collect()
    )
    if not top:
        return recommend.station_day_series(hourly, -1, "1970-01-01")
    return recommend.station_day_series(hourly, int(top[0]["uid"]), str(top[0]["D"]))


# Pages, archives and legacy exports --------------------------------------------


def _pages(spark, tables):
    configure(spark)
    return spark.read.parquet(table(tables, "crawl_pages"))


def _archives(spark, tables):
    configure(spark)
    return spark.read.parquet(table(tables, "day_archives"))


def _csv_lines(spark, tables):
    configure(spark)
    return spark.read.parquet(table(tables, "snapshot_csv_lines"))


def ingest_archives(spark, tables):
    """All archives into a month-partitioned snapshot table and error log."""
    snaps, _ = ingest.ingest_archives(_archives(spark, tables), job_dir(spark, "ingest_archives", tables))
    return snaps


def ingest_pages(spark, tables):
    """Unarchived pages into the snapshot table and error log (idempotent on rerun)."""
    snaps, _ = ingest.ingest_pages(_pages(spark, tables), job_dir(spark, "ingest_pages", tables))
    return snaps


def archive_months(spark, tables):
    return pages.archive_months(_archives(spark, tables))


def page_errors(spark, tables):
    return pages.page_errors(_pages(spark, tables), _archives(spark, tables))


def crawl_timestamps(spark, tables):
    return pages.crawl_timestamps(_pages(spark, tables), _archives(spark, tables))


def embedded_payloads(spark, tables):
    return pages.embedded_payloads(_pages(spark, tables))


def region_places(spark, tables):
    return pages.region_places(_pages(spark, tables))


def normalize_place_columns(spark, tables):
    return pages.normalize_place_columns(_pages(spark, tables))


def archive_completeness(spark, tables):
    return pages.archive_completeness(_archives(spark, tables))


def load_csv_snapshots(spark, tables):
    """Legacy CSV lines as typed snapshots; malformed lines are written to a quarantine table."""
    lines, out = _csv_lines(spark, tables), job_dir(spark, "load_csv_snapshots", tables)
    parsed = stored(spark, f"{out}/parsed", lambda: legacy_csv.parse_csv_lines(lines), recompute=True)
    stored(spark, f"{out}/quarantine", lambda: legacy_csv.csv_quarantine(parsed), recompute=True)
    return legacy_csv.good_rows(parsed)


def monthly_csv_export(spark, tables, month=None):
    """Export the snapshots as gzip CSV by month and load them back."""
    out = job_dir(spark, "monthly_csv_export", tables)
    ingest.export_monthly_csv(_raw(spark, tables), out)
    return ingest.read_monthly_csv(spark, out, month)


def rental_history(spark, tables):
    """Hourly rentals from all that was ever crawled: archives, loose pages,
    legacy exports and the current one. Failed pages and lines are logged by
    the jobs that read them."""
    sources = (ingest_archives, ingest_pages, load_csv_snapshots, load_snapshots_job)
    union = reduce(DataFrame.unionByName, [job(spark, tables).select(*SNAPSHOT_COLUMNS) for job in sources])
    return stored(spark, job_dir(spark, "rental_history", tables), lambda: rentals.hourly_rentals(union), recompute=True)


def combined_snapshots(spark, tables):
    return legacy_csv.combined_snapshots(_snap(spark, tables), legacy_csv.load_csv_snapshots(_csv_lines(spark, tables)))


# Incremental and streaming jobs --------------------------------------------------

RAW_STREAM_SCHEMA = refresh.RAW_SCHEMA.replace("dt timestamp", "dt timestamp_ntz")
PAGES_SCHEMA = "fname string, archive string, html string"


def _halves(spark, tables):
    """An earlier load of the export and the rows that arrive after it."""
    configure(spark)
    halves = refresh.split_in_file_order(spark.read.parquet(table(tables, "station_snapshots")))
    return [rows.withColumn("dt", F.col("dt").cast("timestamp")) for rows in halves]


def hourly_rentals_refresh(spark, tables):
    """Load the first half of the export, then refresh with the second half:
    only the months the new rows touch are recomputed."""
    store = job_dir(spark, "hourly_rentals_refresh", tables)
    earlier, later = _halves(spark, tables)
    for batch_id, rows in enumerate((earlier, later)):
        refresh.refresh_hourly_rentals(spark, store, refresh.append_batch(rows, store, batch_id))
    return refresh.read_hourly_rentals(spark, store)


def late_snapshot_merge(spark, tables):
    """Merge the export into a keyed snapshot table in two arrivals, in file order."""
    target = job_dir(spark, "late_snapshot_merge", tables)
    earlier, later = _halves(spark, tables)
    for rows in (earlier, later):
        refresh.merge_snapshots(spark, target, rows, "_order")
    return refresh.read_merged(spark, target)


def _snapshot_stream(spark, tables):
    configure(spark)
    return streaming.read_stream(spark, table(tables, "station_snapshots"), RAW_STREAM_SCHEMA)


def stream_hourly_rentals(spark, tables):
    out = job_dir(spark, "stream_hourly_rentals", tables)
    return streaming.stream_hourly_rentals(_snapshot_stream(spark, tables), out)


def stream_hourly_availability(spark, tables):
    out = job_dir(spark, "stream_hourly_availability", tables)
    return streaming.stream_hourly_availability(_snapshot_stream(spark, tables), out)


def current_station_status(spark, tables):
    out = job_dir(spark, "current_station_status", tables)
    return streaming.current_station_status(_snapshot_stream(spark, tables), out)


def empty_station_alerts(spark, tables, minutes=30):
    """Alerts for stations that stand empty, kept up to date as rows arrive."""
    out = job_dir(spark, "empty_station_alerts", tables, str(minutes))
    return streaming.empty_station_alerts(_snapshot_stream(spark, tables), out, minutes)


def stream_ingest_pages(spark, tables):
    configure(spark)
    out = job_dir(spark, "stream_ingest_pages", tables)
    stream = streaming.read_stream(spark, table(tables, "crawl_pages"), PAGES_SCHEMA)
    return streaming.stream_ingest_pages(stream, out)
