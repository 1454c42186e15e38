"""Bronze to raw: decode each object once, into either the raw table or the quarantine table.

These two tables track what has been loaded, by full object key, so there is no separate state
that an interrupted run could leave out of sync. The checkpoint of daily key fingerprints written
by each load is only an optimization, and is valid only for the table versions in its file name.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.keyed import union_all
from quoteloom.plans.lakehouse import Branch
from quoteloom.plans.records import (
    filter_valid_records,
    decode,
    is_record_key,
    keep_rejected_text,
    rejected,
)
from quoteloom.session import cached
from quoteloom.sources.buckets import Bucket
from quoteloom.sources.files import Folder


def load_raw(branch: Branch, bucket: Bucket | None = None) -> None:
    """Load new objects from ``bucket``, or from the branch's bronze table if none is given."""
    if bucket is None:
        _load_from_bronze(branch)
    else:
        _load_from_bucket(branch, bucket)


def _load_from_bucket(branch: Branch, bucket: Bucket) -> None:
    """Load new objects, checking only the days whose keys changed since the last complete load."""
    label = branch.asset.label
    checkpoints = Folder(branch.spark, f"{branch.raw.path}/listings")
    listing = bucket.listing(label).filter(is_record_key(branch.asset))
    if branch.raw.exists() or branch.quarantine.exists():
        file_name = _checkpoint_file_name(branch)
        previous = (
            json.loads(checkpoints.read_text(file_name))
            if checkpoints.exists(file_name)
            else {}
        )
        with cached(listing):
            fingerprints = _compute_daily_fingerprints(listing, branch)
            changed_days = [
                day
                for day, fingerprint in fingerprints.items()
                if fingerprint != previous.get(day)
            ]
            with cached(
                _filter_new_objects(
                    listing.filter(branch.raw.period().isin(changed_days)), branch
                )
            ) as new_objects:
                if new_objects.count():
                    _load_objects(bucket.fetch(new_objects), branch)
    else:
        fingerprints = _compute_daily_fingerprints(listing, branch)
        _load_objects(bucket.read(label), branch)
    if not checkpoints.exists(file_name := _checkpoint_file_name(branch)):
        checkpoints.create_text(file_name, json.dumps(fingerprints))


def _compute_daily_fingerprints(
    listing: DataFrame, branch: Branch
) -> dict[str, list[int]]:
    """Return the object count and key checksum per day, taking the day from the object key."""
    fingerprint = F.array(F.count("*"), F.bit_xor(F.xxhash64("object_key")))
    return dict(listing.groupBy(branch.raw.period()).agg(fingerprint).collect())


def _checkpoint_file_name(branch: Branch) -> str:
    return (
        f"{branch.raw.snapshot().version}-{branch.quarantine.snapshot().version}.json"
    )


def _load_from_bronze(branch: Branch) -> None:
    changes = branch.bronze.changes_for(branch.raw)
    if changes:
        last_modified = F.col("broker_time").alias("last_modified")
        objects = changes.rows.select("object_key", last_modified, "body")
        _load_objects(_filter_new_objects(objects, branch), branch, changes.version)


def _filter_new_objects(objects: DataFrame, branch: Branch) -> DataFrame:
    """Drop already processed objects, scanning only the partitions for the days in their keys."""
    processed = union_all(
        [branch.raw.around(objects), branch.quarantine.around(objects)]
    )
    return objects.join(processed, "object_key", "left_anti")


def _load_objects(
    objects: DataFrame, branch: Branch, source_version: int | None = None
) -> None:
    decoded = decode(objects.filter(is_record_key(branch.asset)), "body", branch.asset)
    with cached(keep_rejected_text(decoded, "body")) as records:
        # The raw commit advances the bronze read position, so it must come last.
        branch.quarantine.append(rejected(records))
        branch.raw.append(filter_valid_records(records), source_version)
