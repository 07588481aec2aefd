"""Declared schemas of the store's tables.

Every reader passes one of these to ``spark.read.schema(...)`` so no job
depends on schema inference and a drifted file fails loudly.
"""

from pyspark.sql import types as T

_S, _L, _I, _B, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ACCOUNTS = _struct(
    ("account_id", _L), ("account_name", _S), ("region", _S), ("account_kind", _S),
    ("replication", _S), ("created_at", _TS), ("hierarchical_ns", _B),
)

CONTAINERS = _struct(
    ("container_id", _L), ("account_id", _L), ("container_name", _S), ("created_at", _TS),
    ("public_access", _S), ("versioning_enabled", _B), ("soft_delete_days", _I),
    ("deleted_at", _TS),
)

LIFECYCLE_RULES = _struct(
    ("rule_id", _L), ("container_id", _L), ("rule_name", _S), ("prefix", _S),
    ("cool_after_days", _I), ("archive_after_days", _I), ("delete_after_days", _I),
    ("enabled", _B),
)

METADATA = T.ArrayType(_struct(("key", _S), ("value", _S)))

LISTINGS = _struct(
    ("container_id", _L), ("name", _S), ("version_id", _S), ("is_current_version", _B),
    ("blob_type", _S), ("size", _L), ("content_md5", _S), ("etag", _S),
    ("content_type", _S), ("access_tier", _S), ("created_at", _TS),
    ("last_modified", _TS), ("last_accessed", _TS), ("deleted", _B),
    ("deleted_at", _TS), ("metadata", METADATA), ("listed_at", _TS),
)

PAYLOADS = _struct(
    ("container_id", _L), ("name", _S), ("version_id", _S), ("fetched_at", _TS),
    ("content", T.BinaryType()),
)

CHANGE_EVENTS = _struct(
    ("event_id", _S), ("event_type", _S), ("api", _S), ("event_time", _TS),
    ("ingested_at", _TS), ("container_id", _L), ("name", _S), ("version_id", _S),
    ("sequencer", _S), ("size", _L), ("content_md5", _S), ("etag", _S),
    ("access_tier", _S), ("copy_source_container_id", _L), ("copy_source_name", _S),
)

REQUESTS = _struct(
    ("request_id", _S), ("request_time", _TS), ("account_id", _L), ("container_id", _L),
    ("name", _S), ("operation", _S), ("status_code", _I), ("error_code", _S),
    ("auth_type", _S), ("request_bytes", _L), ("response_bytes", _L),
    ("e2e_latency_ms", _I), ("server_latency_ms", _I), ("client_ip", _S),
    ("user_agent", _S),
)

TRANSFER_REQUESTS = _struct(
    ("request_id", _L), ("submitted_at", _TS), ("principal", _S), ("verb", _S),
    ("src_container_id", _L), ("src_prefix", _S), ("dst_container_id", _L),
    ("dst_prefix", _S), ("keys", T.ArrayType(_S)), ("recursive", _B),
    ("on_conflict", _S), ("delete_extra", _B), ("dry_run", _B),
)

TRANSFER_RESULTS = _struct(
    ("request_id", _L), ("attempt", _I), ("container_id", _L), ("name", _S),
    ("source_name", _S), ("status", _S), ("bytes_transferred", _L),
    ("started_at", _TS), ("finished_at", _TS), ("error_code", _S),
)

DOCUMENTS = _struct(
    ("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L),
)

REPLICA_READS = _struct(("container_id", _L), ("name", _S), ("day", T.DateType()), ("n_reads", _L))

SCHEMAS = {
    "accounts": ACCOUNTS,
    "containers": CONTAINERS,
    "lifecycle_rules": LIFECYCLE_RULES,
    "listings": LISTINGS,
    "payloads": PAYLOADS,
    "change_events": CHANGE_EVENTS,
    "requests": REQUESTS,
    "transfer_requests": TRANSFER_REQUESTS,
    "transfer_results": TRANSFER_RESULTS,
    "documents": DOCUMENTS,
    "replica_reads": REPLICA_READS,
}
