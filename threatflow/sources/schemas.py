"""Schema definitions for all tables. Reads and writes resolve columns by name."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


_VERDICT_AND_OCCURRENCE_COLUMNS = {
    "threat_score": "double",
    "is_suspicious": "boolean",
    "domains": "array<string>",
    "first_seen_ts": "timestamp",
    "assessed_ts": "timestamp",
}
DIM_IMAGES = {
    "image_id": "string",
    "image_url": "string",
    **_VERDICT_AND_OCCURRENCE_COLUMNS,
}
DIM_SCRIPTS = {
    "script_id": "string",
    "script_ref": "string",
    "is_inline": "boolean",
    **_VERDICT_AND_OCCURRENCE_COLUMNS,
}
VIEWS = {
    "domain": "string",
    "view_ts": "timestamp",
    "user_id": "bigint",
    "view_date": "date",
    "html": "string",
    "ingest_ts": "timestamp",
}
SMS = {
    "sms_id": "bigint",
    "received_ts": "timestamp",
    "user_id": "bigint",
    "raw_text": "string",
}

_PIXEL_COLUMNS = {
    "width": "int",
    "height": "int",
    "channels": "int",
    "pixels": "binary",
}

INPUTS: Mapping[str, Columns] = {
    "raw_domains_views": VIEWS,
    "raw_sms": SMS,
    "dim_images": DIM_IMAGES,
    "dim_scripts": DIM_SCRIPTS,
    "asset_verdicts": {
        "verdict_id": "bigint",
        "asset_id": "string",
        "kind": "string",
        "threat_score": "double",
        "is_suspicious": "boolean",
        "model_version": "string",
        "assessed_ts": "timestamp",
    },
    "asset_labels": {
        "asset_id": "string",
        "kind": "string",
        "is_malicious": "boolean",
        "labeled_ts": "timestamp",
    },
    "asset_fetches": {
        "fetch_id": "bigint",
        "url": "string",
        "fetched_ts": "timestamp",
        "http_status": "int",
        "payload": "binary",
    },
    "short_links": {
        "short_link": "string",
        "target_url": "string",
        "checked_ts": "timestamp",
    },
    "protected_brands": {"brand": "string", "official_domain": "string"},
    "cycle_runs": {
        "run_id": "bigint",
        "slot_ts": "timestamp",
        "attempt": "int",
        "status": "string",
        "finished_ts": "timestamp",
    },
    "image_pixels": {
        "picture_id": "bigint",
        "url": "string",
        "fetched_ts": "timestamp",
        **_PIXEL_COLUMNS,
    },
    "brand_logos": {"logo_id": "bigint", "brand": "string", **_PIXEL_COLUMNS},
}

# File ingestion tracking.

INVALID_FILES = {
    "source_file": "string",
    "delivery_date": "date",
    "stamp": "string",
    "outcome": "string",
    "cause": "string",
}
DELIVERED_FILES = {
    "run_no": "int",
    **INVALID_FILES,
    "loaded_rows": "bigint",
    "event_hours": "array<bigint>",
    "first_arrival_ts": "timestamp",
    "last_arrival_ts": "timestamp",
    "replaces": "int",
}
CHECK_RUNS = {"run_no": "int", "checks": "int"}
LISTED_FOLDERS = {"delivery_date": "date", "changed_ms": "bigint"}

# Traffic layers.

TRIAGED_VIEWS = {**VIEWS, "outcome": "string"}
_BUCKET_COLUMNS = {
    "domain": "string",
    "bucket_ts": "timestamp",
    "view_date": "date",
    "views": "bigint",
}
BUCKETS = {**_BUCKET_COLUMNS, "unique_users": "bigint"}
LIVE_COUNTS = {**_BUCKET_COLUMNS, "arrival_slot": "bigint"}
USER_SKETCHES = {**_BUCKET_COLUMNS, "user_sketch": "binary"}
TRAFFIC_PROFILE = {
    "view_date": "date",
    "domain": "string",
    "minute_offset": "int",
    "sum_views": "bigint",
    "cnt_windows": "bigint",
}
RUNS = {"run_ts": "timestamp", "run_date": "date"}
ANOMALIES = {
    **RUNS,
    "domain": "string",
    "last_hour_views": "bigint",
    "avg_hourly_views_30d": "double",
    "is_anomaly": "boolean",
    "total_views_30d": "bigint",
    "pct_of_30d": "double",
}

# Asset layers.

ASSET_OCCURRENCES = {
    "asset_id": "string",
    "kind": "string",
    "asset_ref": "string",
    "script_type": "string",
    "domain": "string",
    "view_ts": "timestamp",
}
EXTRACTED_ASSETS = {
    **ASSET_OCCURRENCES,
    "ingest_ts": "timestamp",
    "ingest_date": "date",
    "source_file": "string",
}
_OCCURRENCE_COLUMNS = {"domains": "array<string>", "first_seen_ts": "timestamp"}
IMAGE_QUEUE = {"asset_id": "string", "image_url": "string", **_OCCURRENCE_COLUMNS}
SCRIPT_QUEUE = {
    "asset_id": "string",
    "script_ref": "string",
    "script_type": "string",
    **_OCCURRENCE_COLUMNS,
}
_ASSET_KEY_COLUMNS = {"kind": "string", "asset_id": "string"}
ASSETS = {
    **_ASSET_KEY_COLUMNS,
    "asset_ref": "string",
    "is_inline": "boolean",
    **_VERDICT_AND_OCCURRENCE_COLUMNS,
}
PLACEMENTS = {"domain": "string", **_ASSET_KEY_COLUMNS}
DATED_PLACEMENTS = {**PLACEMENTS, "known_ts": "timestamp"}
EVIDENCE_LEDGER = {
    **_ASSET_KEY_COLUMNS,
    **DATED_PLACEMENTS,
    "valid_from": "timestamp",
    "valid_to": "timestamp",
}
ASSET_QUEUE = {
    **_ASSET_KEY_COLUMNS,
    "asset_ref": "string",
    "script_type": "string",
    **_OCCURRENCE_COLUMNS,
}
RANKED_QUEUE = {
    **_ASSET_KEY_COLUMNS,
    "first_seen_ts": "timestamp",
    "on_lookalike": "boolean",
    "queue_rank": "bigint",
}
ATTEMPTS = {
    **_ASSET_KEY_COLUMNS,
    "reason": "string",
    "on_lookalike": "boolean",
    "queue_rank": "bigint",
    "threat_score": "double",
    "is_suspicious": "boolean",
    "failure": "string",
    "assessed_ts": "timestamp",
}
REASSESSMENT_QUEUE = {
    **_ASSET_KEY_COLUMNS,
    "asset_ref": "string",
    "is_suspicious": "boolean",
    "assessed_ts": "timestamp",
    "age_days": "int",
    "domain_count": "int",
}
SWAP_QUEUE = {
    **_ASSET_KEY_COLUMNS,
    "asset_ref": "string",
    "is_inline": "boolean",
    "was_suspicious": "boolean",
    "fetch_id": "bigint",
    "content_id": "string",
}
DOWNLOADS = {
    **INPUTS["asset_fetches"],
    "reason": "string",
    "outcome": "string",
    "part": "int",
    "content_id": "string",
}

# Signals and decisions.

_DOMAIN_SNAPSHOT_KEY_COLUMNS = {"snapshot_ts": "timestamp", "domain": "string"}
IMAGE_EVIDENCE = {
    "suspicious_image_count": "bigint",
    "max_image_threat": "double",
    "image_ids": "array<string>",
    "image_urls": "array<string>",
}
SCRIPT_EVIDENCE = {
    "suspicious_script_count": "bigint",
    "max_script_threat": "double",
    "has_inline_suspect": "boolean",
    "script_ids": "array<string>",
    "script_refs": "array<string>",
}
SIGNALS = {
    **_DOMAIN_SNAPSHOT_KEY_COLUMNS,
    **IMAGE_EVIDENCE,
    **SCRIPT_EVIDENCE,
    "traffic_anomaly": "boolean",
    "signal_count": "int",
    "combined_threat": "double",
    "has_both_image_and_script": "boolean",
    "max_overall_threat": "double",
}
_SEVERITY_COLUMNS = {
    "traffic_anomaly": "boolean",
    "signal_count": "int",
    "has_both_image_and_script": "boolean",
    "severity": "string",
}
IMAGE_BLOCKS = {**_DOMAIN_SNAPSHOT_KEY_COLUMNS, **IMAGE_EVIDENCE, **_SEVERITY_COLUMNS}
SCRIPT_BLOCKS = {**_DOMAIN_SNAPSHOT_KEY_COLUMNS, **SCRIPT_EVIDENCE, **_SEVERITY_COLUMNS}
SMS_DECISIONS = {
    "sms_id": "bigint",
    "received_ts": "timestamp",
    "user_id": "bigint",
    "should_block": "boolean",
    "suspicious_domains": "array<string>",
    "max_threat": "double",
    "max_signal_count": "int",
    "severity": "string",
}
SMS_BLOCKS = {"snapshot_ts": "timestamp", **SMS_DECISIONS}
LIVE_SMS_DECISIONS = {
    **SMS_DECISIONS,
    "tokens": "array<string>",
    "signals_ts": "timestamp",
}
BLOCKLIST = {
    "domain": "string",
    "image_severity": "string",
    "script_severity": "string",
    "severity": "string",
    "signal_count": "int",
    "combined_threat": "double",
}
MENTIONS = {
    "sms_id": "bigint",
    "user_id": "bigint",
    "domain": "string",
    "received_ts": "timestamp",
}
VISITS = {"user_id": "bigint", "domain": "string", "view_ts": "timestamp"}
LURE_VISITS = {
    "sms_id": "bigint",
    "user_id": "bigint",
    "domain": "string",
    "view_ts": "timestamp",
    "received_ts": "timestamp",
}

# Domain state and history.

DOMAIN_STATE = {
    "suspicious_image_count": "bigint",
    "suspicious_script_count": "bigint",
    "max_threat": "double",
}
STATE_SNAPSHOTS = {**_DOMAIN_SNAPSHOT_KEY_COLUMNS, **DOMAIN_STATE}
LIVE_DOMAINS = {"domain": "string", **DOMAIN_STATE}
LIVE_VERDICTS = {
    **_ASSET_KEY_COLUMNS,
    "assessed_ts": "timestamp",
    "verdict_id": "bigint",
    "threat_score": "double",
    "is_suspicious": "boolean",
}
LIVE_LISTINGS = {**PLACEMENTS, "threat_score": "double"}
VALIDITY_COLUMNS = {
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "is_current": "boolean",
}
DOMAIN_HISTORY = {**LIVE_DOMAINS, **VALIDITY_COLUMNS}
DECISION_HISTORY = {**LIVE_DOMAINS, "severity": "string", **VALIDITY_COLUMNS}
