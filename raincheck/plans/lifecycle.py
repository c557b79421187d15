"""Model versions, promotions and aliases, all derived from the tracking log.

The log is the only state. Each city's events are ordered by `event_time`, then `event_id`. A ready
run is registered as the next version in staging; a promotion request moves the staged version to
production and archives its predecessor. A request therefore takes effect if and only if the
previous event, among ready runs and requests, is a run, so no replay loop is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.functions.clock import plus_hours
from raincheck.operators.asof import asof_join
from raincheck.operators.series import (
    OrderedSeries,
    next_non_null,
    aggregate_over_key,
    previous_non_null,
    running_sum,
)

RUN, PROMOTE = "run", "promote"
STAGING = "staging"
PROD = "prod"
ARCHIVED = "archived"

# Maximum test RMSE, in hours, for a run to be registered.
MAX_RMSE = 0.5

# The model's folder within a run's artifacts.
MODEL_FOLDER = "random_forest_model"

_EVENT_ORDER = ("event_time", "event_id")


def passes_gate() -> Column:
    """Return true if `rmse` is a number no greater than `MAX_RMSE`."""
    return F.coalesce(F.col("rmse") <= MAX_RMSE, F.lit(False))


def gate_verdict(max_rmse: float = MAX_RMSE) -> Column:
    """Return `ready`, or the first reason a run cannot be registered."""
    rmse = F.col("rmse")
    return (
        F.when(rmse.isNull() | F.isnan(rmse), "no_metric")
        .when(rmse > max_rmse, "too_high")
        .when(F.col("run_id").isNull(), "no_run")
        .when(F.col("artifact_uri").isNull(), "no_artifact")
        .otherwise("ready")
    )


def validation_passed(max_rmse: float = MAX_RMSE) -> Column:
    """Return true for a run within `max_rmse`. Validation precedes export, so needs no artifact."""
    return gate_verdict(max_rmse).isin("no_artifact", "ready")


def run_model_uri() -> Column:
    """Return the `runs:/` URI of a run's model, which is independent of its storage location."""
    return F.concat(F.lit("runs:/"), "run_id", F.lit(f"/{MODEL_FOLDER}"))


def validate_runs(log_df: DataFrame, max_rmse: float = MAX_RMSE) -> DataFrame:
    """Return every run with its validation result."""
    return log_df.where(_is_event_type(RUN)).select(
        "event_id",
        "city",
        "run_id",
        F.nanvl("rmse", F.lit(None)).alias("rmse"),
        gate_verdict(max_rmse).alias("verdict"),
        validation_passed(max_rmse).cast("int").alias("validation_passed"),
    )


def _is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def _build_version_history(log_df: DataFrame) -> OrderedSeries:
    """Return each city's ready runs and promotion requests in event order.

    `version` is the latest version as of each event. For a request that takes effect, `promoted`
    holds the run moved to production.
    """
    events_df = log_df.where(
        _is_event_type(PROMOTE) | (_is_event_type(RUN) & (gate_verdict() == "ready"))
    )
    event = F.struct(
        "event_type", "run_id", "artifact_uri", "rmse", "data_timestamp_max"
    )
    is_promotion = _is_event_type(PROMOTE) & (F.col("before.event_type") == RUN)
    return (
        OrderedSeries.of(events_df, ["city"], _EVENT_ORDER)
        .scan(
            version=running_sum(_is_event_type(RUN).cast("int")),
            before=previous_non_null(event),
        )
        .with_columns(
            version=F.col("version").cast("int"),
            promoted=F.when(is_promotion, F.col("before")),
        )
    )


def _if_promotion(value: Column | str) -> Column:
    return F.when(
        F.col("promoted").isNotNull(), F.col(value) if isinstance(value, str) else value
    )


def model_versions(log_df: DataFrame) -> DataFrame:
    """Return one row per ready run, with versions numbered from 1 within each city."""
    runs_df = (
        _build_version_history(log_df.where(_is_event_type(RUN)))
        .scan(newest=aggregate_over_key(F.max, F.col("version")))
        .rows
    )
    return runs_df.select(
        "city",
        "version",
        "event_id",
        "run_id",
        F.col("event_time").alias("registered_at"),
        run_model_uri().alias("model_uri"),
        "rmse",
        "params.n_estimators",
        "params.max_depth",
        (F.col("version") == F.col("newest")).alias("is_newest"),
    )


def promotions(log_df: DataFrame) -> DataFrame:
    """Return each promotion request's outcome and the versions it promoted and archived."""
    events_df = (
        _build_version_history(log_df)
        .scan(former=previous_non_null(_if_promotion("version")))
        .rows
    )
    return events_df.where(_is_event_type(PROMOTE)).select(
        "event_id",
        "city",
        "event_time",
        _if_promotion(F.lit("promoted")).otherwise("nothing_staged").alias("outcome"),
        _if_promotion("version").alias("version"),
        "promoted.run_id",
        F.concat("promoted.artifact_uri", F.lit(f"/{MODEL_FOLDER}")).alias("model_uri"),
        _if_promotion("former").alias("archived_version"),
    )


def model_stages(log_df: DataFrame) -> DataFrame:
    """Return each version's stage and alias at the end of the log, and its production period."""
    version = F.col("version")
    promoted_at = F.col("promoted_at")
    promotion = _if_promotion(F.struct("version", "event_time"))
    promotion_time = F.when(
        F.col("ahead.version") == version, F.col("ahead.event_time")
    )
    promoted_flag = promoted_at.isNotNull().cast("int")
    versions = (
        _build_version_history(log_df)
        .scan(ahead=next_non_null(promotion))
        .where(_is_event_type(RUN))
        .with_columns(promoted_at=promotion_time)
        .scan(
            replaced_at=next_non_null(promoted_at),
            so_far=running_sum(promoted_flag),
            in_all=aggregate_over_key(F.sum, promoted_flag),
            newest=aggregate_over_key(F.max, version),
        )
    )
    later_promotions = F.when(
        promoted_at.isNotNull(), F.col("in_all") - F.col("so_far")
    )
    stage = (
        F.when(later_promotions == 0, "production")
        .when(later_promotions > 0, ARCHIVED)
        .otherwise(STAGING)
    )
    alias = (
        F.when(later_promotions == 0, PROD)
        .when(later_promotions == 1, ARCHIVED)
        .when(version == F.col("newest"), STAGING)
    )
    return versions.rows.select(
        "city",
        "version",
        "run_id",
        stage.alias("stage"),
        alias.alias("alias"),
        "promoted_at",
        F.when(later_promotions > 0, F.col("replaced_at")).alias("archived_at"),
        "artifact_uri",
    )


def resolve_aliases(log_df: DataFrame) -> DataFrame:
    """Return alias versions and current run metrics for each city with a registered version."""
    events_df = (
        _build_version_history(log_df)
        .scan(former=previous_non_null(_if_promotion("version")))
        .rows
    )
    latest_version = F.max("version")
    prod_version = F.max(_if_promotion("version"))
    has_staged_version = ~latest_version.eqNullSafe(prod_version)
    run_order = F.when(_is_event_type(RUN), F.col("version"))
    ranking_key = F.when(
        _is_event_type(RUN), F.struct("rmse", (-F.col("version")).alias("recency"))
    )
    prod_run = F.max_by("promoted", _if_promotion("version"))
    return (
        events_df.groupBy("city")
        .agg(
            latest_version.alias("versions"),
            F.count("promoted").cast("int").alias("promotions"),
            F.when(has_staged_version, latest_version).alias("staging_version"),
            prod_version.alias("prod_version"),
            F.max(_if_promotion("former")).alias("archived_version"),
            F.when(has_staged_version, F.max_by("rmse", run_order)).alias(
                "staging_rmse"
            ),
            prod_run["rmse"].alias("prod_rmse"),
            prod_run["data_timestamp_max"].alias("trained_until"),
            F.min_by("version", ranking_key).alias("best_version"),
        )
        .where(F.col("versions") > 0)
    )


def compare_staging_to_prod(log_df: DataFrame) -> DataFrame:
    """Compare each staged version's logged RMSE with that of the production version."""
    staging_rmse = F.col("staging_rmse")
    prod_rmse = F.col("prod_rmse")
    verdict = (
        F.when(prod_rmse.isNull(), "first")
        .when(staging_rmse < prod_rmse, "better")
        .when(staging_rmse == prod_rmse, "same")
        .otherwise("worse")
    )
    return (
        resolve_aliases(log_df)
        .where(F.col("staging_version").isNotNull())
        .select(
            "city",
            "staging_version",
            staging_rmse,
            "prod_version",
            prod_rmse,
            "best_version",
        )
        .withColumn("verdict", verdict)
    )


def check_retraining_due(
    log_df: DataFrame, features: DataFrame, max_age_hours: int = 168
) -> DataFrame:
    """Check whether the production model is missing or stale for each city with features."""
    trained_until = F.col("trained_until")
    is_cutoff_missing = trained_until.isNull()
    is_stale = plus_hours(trained_until, max_age_hours) < F.col("newest_feature")
    # Grouping by a struct decouples the aggregation from the join's partitioning, which lets
    # Spark split a skewed city's join partition.
    return (
        features.select("city", "timestamp")
        .join(resolve_aliases(log_df), "city", "left")
        .groupBy(F.struct("city", "prod_version", "trained_until").alias("model"))
        .agg(
            F.max("timestamp").alias("newest_feature"),
            F.count_if(is_cutoff_missing | (F.col("timestamp") > trained_until)).alias(
                "new_rows"
            ),
        )
        .select("model.*", "newest_feature", "new_rows")
        .withColumn("due", is_cutoff_missing | is_stale)
    )


def resolve_serving_versions(requests: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return the version that held the `prod` alias when each request was received."""
    distinct_requests_df = requests.select(
        "request_id", "city", "received_at"
    ).distinct()
    promotions_df = (
        _build_version_history(log_df)
        .rows.where(F.col("promoted").isNotNull())
        .select(
            "city", "version", "promoted.run_id", "promoted.artifact_uri", *_EVENT_ORDER
        )
    )
    joined_df = asof_join(
        distinct_requests_df,
        promotions_df,
        ["city"],
        ("received_at", "request_id"),
        _EVENT_ORDER,
    )
    return joined_df.withColumnRenamed("event_time", "promoted_at").drop("event_id")
