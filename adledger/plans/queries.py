"""Read-only reports and lookups, each a function of (spark, tables_dir).

``tables_dir`` is a folder holding the Parquet tables ad_messages,
event_history, timeline_snapshot, lookup_requests (and events for the shared
event table).  Every function only declares the plan and returns the
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adledger.operators import audience, audits, ingest, profiles, replay, sketches, timeline
from adledger.session import configure
from adledger.sources import shared_events, tables

# Parameters of the single-user lookups.
LOOKUP_USER = "user_100"
LOOKUP_SIZE = 5
SCAN_START_KEY = "user_10#"
TOP_K = 10


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.decode(tables.messages(configure(spark), tables_dir))


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.history(configure(spark), tables_dir)


def _snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.timeline_snapshot(configure(spark), tables_dir)


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.flatten_cells(_snapshot(spark, tables_dir))


# -- the shared event table --------------------------------------------------

def flagship_recent_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's five newest events from the shared event table, keyed as the timeline keys them."""
    decoded = shared_events.as_decoded(tables.shared_events(configure(spark), tables_dir))
    rows = ingest.timeline_from_messages(decoded).drop("versions")
    return timeline.recent_events_per_user(rows, LOOKUP_SIZE)


# -- decoding the queue ------------------------------------------------------

def parse_events(spark, tables_dir):
    """Accepted deliveries as typed ad events, one row per delivery."""
    return ingest.parse_events(_decoded(spark, tables_dir))


def rejected_events(spark, tables_dir):
    """Every dropped delivery with its stage ('parse' or 'key') and reason."""
    return ingest.rejected_events(_decoded(spark, tables_dir))


def history_rows(spark, tables_dir):
    """Accepted events shaped as five-column history records."""
    return ingest.history_rows(ingest.parse_events(_decoded(spark, tables_dir)))


def keyable_events(spark, tables_dir):
    """Accepted events whose timeline key can be computed."""
    return ingest.keyable_events(_decoded(spark, tables_dir))


def timeline_keys(spark, tables_dir):
    """The timeline row key of every keyable delivery."""
    return ingest.timeline_keys(_decoded(spark, tables_dir))


def timeline_cells(spark, tables_dir):
    """The three event_data cells of every keyable delivery."""
    return ingest.timeline_cells(_decoded(spark, tables_dir))


def timeline_from_messages(spark, tables_dir):
    """Current timeline rows built from the deliveries alone, with the winner of each key."""
    return ingest.timeline_from_messages(_decoded(spark, tables_dir))


# -- message audits ----------------------------------------------------------

def duplicate_deliveries(spark, tables_dir):
    """Message ids delivered more than once."""
    return audits.duplicate_deliveries(tables.messages(configure(spark), tables_dir))


def dedup_events_by_id(spark, tables_dir):
    """One record per event id, taken from its first delivery."""
    return audits.dedup_events_by_id(_decoded(spark, tables_dir))


def republished_events(spark, tables_dir):
    """Event ids published under several message ids."""
    return audits.republished_events(_decoded(spark, tables_dir))


def collision_report(spark, tables_dir):
    """Keys where distinct events of one user and millisecond collapsed, and the winner."""
    return audits.collision_report(_decoded(spark, tables_dir))


def sink_reconciliation(spark, tables_dir):
    """Per user: history rows, timeline versions and keys, and why they differ."""
    return audits.sink_reconciliation(_decoded(spark, tables_dir))


def late_event_report(spark, tables_dir):
    """Per publish day: deliveries and how many arrive late or ahead."""
    return audits.late_event_report(_decoded(spark, tables_dir))


def reject_summary(spark, tables_dir):
    """Dropped deliveries per publish day, stage and reason."""
    return audits.reject_summary(_decoded(spark, tables_dir))


def payload_key_profile(spark, tables_dir):
    """Distinct top-level key sets of accepted payloads, with counts and first/last seen."""
    return audits.payload_key_profile(_decoded(spark, tables_dir))


def approx_ingest_lag_quantiles(spark, tables_dir):
    """Approximate daily publish-lag percentiles."""
    return sketches.approx_ingest_lag_quantiles(audits.publish_lags(_decoded(spark, tables_dir)))


# -- history reports ---------------------------------------------------------


def reach_by_frequency(spark, tables_dir):
    """Users per product and number of ads seen, with their clicks, to set a frequency cap."""
    return audience.reach_by_frequency(_history(spark, tables_dir))


def conversion_funnel(spark, tables_dir):
    """Users per product who saw its ad, then clicked, then converted, and how long each step took."""
    return audience.conversion_funnel(_history(spark, tables_dir))


def weekly_retention(spark, tables_dir):
    """Share of each week's new users who come back in later weeks."""
    return audience.weekly_retention(_history(spark, tables_dir))


def approx_daily_active_users(spark, tables_dir):
    """Estimated distinct users per UTC day (HyperLogLog)."""
    return sketches.approx_daily_active_users(_history(spark, tables_dir))


def approx_product_reach(spark, tables_dir):
    """Estimated distinct users per UTC day and product (HyperLogLog)."""
    return sketches.approx_product_reach(_history(spark, tables_dir))


def approx_revenue_quantiles(spark, tables_dir):
    """Approximate click-revenue quantiles per product."""
    return sketches.approx_revenue_quantiles(_history(spark, tables_dir))


def approx_heavy_hitter_users(spark, tables_dir):
    """Users with about 1 % or more of all rows, from a frequent-items sketch."""
    return sketches.approx_heavy_hitter_users(_history(spark, tables_dir))


# -- timeline reads and lookups ----------------------------------------------

def latest_versions(spark, tables_dir):
    """The newest version of every timeline cell."""
    return timeline.latest_versions(_snapshot(spark, tables_dir))


def flatten_cells(spark, tables_dir):
    """One flat current row per timeline key."""
    return _rows(spark, tables_dir)


def anomalous_timeline_keys(spark, tables_dir):
    """Timeline keys of unusual form, with the reasons."""
    return timeline.anomalous_timeline_keys(_snapshot(spark, tables_dir))


def timeline_version_debt(spark, tables_dir):
    """Superseded timeline versions per write day: what a compaction would drop."""
    return timeline.version_debt(_snapshot(spark, tables_dir))


def scan_from_key(spark, tables_dir):
    """The literal start-key scan from 'user_10#': five rows, no upper bound."""
    return timeline.scan_from_key(_rows(spark, tables_dir), SCAN_START_KEY, LOOKUP_SIZE)


def recent_events(spark, tables_dir):
    """The five newest events of 'user_100'."""
    return timeline.recent_events(_snapshot(spark, tables_dir), LOOKUP_USER, LOOKUP_SIZE)


def recent_events_per_user(spark, tables_dir):
    """The five newest events of every user."""
    return timeline.recent_events_per_user(_rows(spark, tables_dir), LOOKUP_SIZE)


def user_profiles(spark, tables_dir):
    """Every user's profile: page size and newest events."""
    return profiles.user_profiles(_rows(spark, tables_dir), LOOKUP_SIZE)


def render_profiles_json(spark, tables_dir):
    """Every profile as the JSON document a lookup returns."""
    return profiles.render_profiles_json(profiles.user_profiles(_rows(spark, tables_dir), LOOKUP_SIZE))


def lookup_profiles(spark, tables_dir):
    """An answer with status and profile for every lookup request."""
    requests = tables.lookup_requests(configure(spark), tables_dir)
    cells = profiles.requested_cells(requests, _snapshot(spark, tables_dir))
    rows = timeline.flatten_cells(cells)
    return profiles.lookup_profiles(requests, profiles.user_profiles(rows, LOOKUP_SIZE))


def replay_lookups(spark, tables_dir):
    """Every lookup request answered from the timeline as it stood when the request came."""
    requests = tables.lookup_requests(configure(spark), tables_dir)
    return replay.replay_lookups(requests, replay.written_cells(_snapshot(spark, tables_dir), _decoded(spark, tables_dir)), LOOKUP_SIZE)


def literal_profile_scan(spark, tables_dir):
    """Every request replayed as a literal start-key scan."""
    requests = tables.lookup_requests(configure(spark), tables_dir)
    return profiles.literal_profile_scan(requests, _rows(spark, tables_dir), LOOKUP_SIZE)


def request_outcome_summary(spark, tables_dir):
    """Lookup outcomes per received hour and status."""
    return profiles.request_outcome_summary(tables.lookup_requests(configure(spark), tables_dir), _snapshot(spark, tables_dir))


def most_requested_users(spark, tables_dir):
    """The ten most requested ids and whether the timeline knows them."""
    requests = tables.lookup_requests(configure(spark), tables_dir)
    return profiles.most_requested_users(requests, _rows(spark, tables_dir), TOP_K)
