"""Folding a change feed into object state, and following copy chains.

Folding events per object in sequencer order keeps only a few "latest"
facts, so it needs no sort of the events: one aggregate with map-side
combining takes, per key, the latest create-or-delete event, the latest
tier change and the latest property update (each a ``max`` over a struct
led by the sequencer). Whether a tier change or property update counts is
then decided by comparing its sequencer with that of the last create.
Because ``max`` is idempotent and order-free, the same fold also merges
partial results computed batch by batch in the streaming jobs.

Sequencers are fixed-width hex strings, so string order is change order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from objtable.sources.sinks import materialize

CREATED, DELETED = "BlobCreated", "BlobDeleted"
TIER_CHANGED, PROPERTIES_UPDATED = "BlobTierChanged", "BlobPropertiesUpdated"


def latest_facts(events: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: ``cd`` (last create/delete), ``tc`` (last tier change), ``pu`` (last property update).

    Each is a struct led by ``seq`` and null when the key has no such event. Of an event's
    deliveries the first counts.
    """
    t = F.col("event_type")
    first = (-F.unix_micros("ingested_at")).alias("first")
    cd = F.struct(F.col("sequencer").alias("seq"), first, (t == CREATED).alias("created"),
                  F.col("size").alias("size"), F.col("content_md5").alias("content_md5"),
                  F.col("access_tier").alias("access_tier"), F.col("event_time").alias("event_time"))
    tc = F.struct(F.col("sequencer").alias("seq"), first, F.col("access_tier").alias("access_tier"))
    pu = F.struct(F.col("sequencer").alias("seq"), F.col("event_time").alias("event_time"))
    return events.groupBy(*keys).agg(
        F.max(F.when(t.isin(CREATED, DELETED), cd)).alias("cd"),
        F.max(F.when(t == TIER_CHANGED, tc)).alias("tc"),
        F.max(F.when(t == PROPERTIES_UPDATED, pu)).alias("pu"),
    )


def merge_facts(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Combine partial :func:`latest_facts` rows (for example one per batch) per key."""
    return facts.groupBy(*keys).agg(F.max("cd").alias("cd"), F.max("tc").alias("tc"),
                                    F.max("pu").alias("pu"))


def fold_state(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Objects that exist after the fold: size, digest, tier, created_at and last_modified.

    Only a create makes an object exist; tier changes and property updates
    count when they come after it.
    """
    def after(fact: str) -> F.Column:
        return F.col(f"{fact}.seq") > F.col("cd.seq")

    tier = F.when(F.col("tc").isNotNull() & after("tc"), F.col("tc.access_tier")) \
        .otherwise(F.col("cd.access_tier"))
    modified = F.when(F.col("pu").isNotNull() & after("pu"), F.col("pu.event_time")) \
        .otherwise(F.col("cd.event_time"))
    return facts.where(F.col("cd.created")).select(
        *keys, F.col("cd.size").alias("size"), F.col("cd.content_md5").alias("content_md5"),
        tier.alias("access_tier"), F.col("cd.event_time").alias("created_at"),
        modified.alias("last_modified"))


def copy_parents(events: DataFrame) -> DataFrame:
    """Objects whose latest create was a server-side copy, with their copy source."""
    created = events.where(F.col("event_type") == CREATED)
    last = created.groupBy("container_id", "name").agg(F.max(F.struct(
        F.col("sequencer").alias("seq"),
        F.col("copy_source_container_id").alias("pc"),
        F.col("copy_source_name").alias("pn"))).alias("c"))
    return last.where(F.col("c.pn").isNotNull()).select(
        "container_id", "name", F.col("c.pc").alias("parent_container_id"),
        F.col("c.pn").alias("parent_name"))


def follow_chains(parents: DataFrame) -> DataFrame:
    """Root and hop count of every copy, following parents while they are copies.

    A frontier of unfinished chains is joined with the parent map once per
    step, so the number of jobs grows with the longest chain, not with the
    data. Each chain carries the objects it has visited; a parent already
    visited ends the chain at the current object. The parent map is written
    to the shared staging folder once, and every step once, so the events are
    read a single time and a lost executor costs one step, not the chain.
    """
    spark = parents.sparkSession
    parents = materialize(spark, parents, "copy_parents")
    step = parents.select(
        F.col("container_id").alias("sc"), F.col("name").alias("sn"),
        F.col("parent_container_id").alias("cc"), F.col("parent_name").alias("cn"),
        F.lit(1).alias("hops"),
        F.array(F.struct(F.col("container_id").alias("c"), F.col("name").alias("n")),
                F.struct(F.col("parent_container_id").alias("c"), F.col("parent_name").alias("n")))
        .alias("seen"))
    pmap = parents.select(F.col("container_id").alias("cc"), F.col("name").alias("cn"),
                          F.col("parent_container_id").alias("nc"), F.col("parent_name").alias("nn"))
    done_parts = []
    while True:
        nxt = step.join(pmap, ["cc", "cn"], "left")
        revisit = F.array_contains(F.col("seen"), F.struct(F.col("nc").alias("c"), F.col("nn").alias("n")))
        moves = F.col("nn").isNotNull() & ~revisit
        stepped = materialize(spark, nxt.withColumn("moves", F.coalesce(moves, F.lit(False))), "copy_chains")
        advanced = stepped.where("moves").select(
            "sc", "sn", F.col("nc").alias("cc"), F.col("nn").alias("cn"),
            (F.col("hops") + 1).alias("hops"),
            F.concat("seen", F.array(F.struct(F.col("nc").alias("c"), F.col("nn").alias("n"))))
            .alias("seen"))
        done_parts.append(stepped.where("not moves").select("sc", "sn", "cc", "cn", "hops"))
        if advanced.isEmpty():
            break
        step = advanced
    result = done_parts[0]
    for part in done_parts[1:]:
        result = result.unionByName(part)
    return result.select(F.col("sc").alias("container_id"), F.col("sn").alias("name"),
                         F.col("cc").alias("root_container_id"), F.col("cn").alias("root_name"),
                         F.col("hops").cast("int").alias("hops"))
