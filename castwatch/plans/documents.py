"""Jobs over the device collection: exploration, grouping, JSON rendering, dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castwatch.operators import devices as D
from castwatch.operators import reconcile
from castwatch.functions import json as J
from castwatch.plans.storage import fresh_path
from castwatch.sources import documents as docs
from castwatch.sources import tables


def scan_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Every device document row as stored: ``id``, ``created_on``, ``json_document``."""
    return tables.device_docs(spark, folder)


def project_json_fields(spark: SparkSession, folder: str) -> DataFrame:
    """``id`` and the exact text of ``id_machine``, ``country``, ``state``, ``city``."""
    return D.project_fields(tables.device_docs(spark, folder))


def id_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's key beside its document ``_id`` and whether they agree."""
    return D.id_consistency(tables.device_docs(spark, folder))


def device_roster(spark: SparkSession, folder: str) -> DataFrame:
    """The loader's roster: one ``id_machine`` per device document."""
    return D.roster(tables.device_docs(spark, folder))


def count_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Devices per exact state text, largest first, NULL state as one group."""
    return D.count_by(tables.device_docs(spark, folder), "state")


def count_by_state_having(spark: SparkSession, folder: str, more_than: int = 50) -> DataFrame:
    """States with strictly more than ``more_than`` devices."""
    return D.count_by(tables.device_docs(spark, folder), "state", more_than)


def sort_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Device documents ordered by state (binary order), NULL state last."""
    return D.sort_by_field(tables.device_docs(spark, folder), "state")


def top_states(spark: SparkSession, folder: str, k: int = 3, more_than: int = 50) -> DataFrame:
    """The ``k`` states with the most devices among those above ``more_than``."""
    return D.top_groups(tables.device_docs(spark, folder), "state", k, more_than)


def top_states_json_object(spark: SparkSession, folder: str) -> DataFrame:
    """Each top state as ``{"state": ..., "machinesDeployed": ...}``."""
    return D.json_objects(top_states(spark, folder))


def top_states_json_array(spark: SparkSession, folder: str) -> DataFrame:
    """Each top state as its own one-element JSON array."""
    return D.json_arrays(top_states(spark, folder))


def top_states_json_arrayagg(spark: SparkSession, folder: str) -> DataFrame:
    """All top states folded into one JSON array in one row (NULL if none qualify)."""
    return D.json_array_agg(top_states(spark, folder))


def serialize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each device document as compact JSON text."""
    return D.serialize(tables.device_docs(spark, folder))


def serialize_documents_pretty(spark: SparkSession, folder: str) -> DataFrame:
    """Each device document as indented JSON text."""
    return D.serialize_pretty(tables.device_docs(spark, folder))


def reregistered_machines(spark: SparkSession, folder: str) -> DataFrame:
    """Machines with more than one device document, with first and last registration."""
    return D.reregistered(tables.device_docs(spark, folder))


def import_device_dump(spark: SparkSession, folder: str, collection_path: str | None = None,
                       rejects_path: str | None = None) -> DataFrame:
    """Load the JSON-lines device dump into a collection keyed by ``_id``.

    Rejected lines (not one JSON object, a repeated key, or a second line for
    an id already taken) are stored with their line number and reason.
    Returns the collection's ``id``, ``json_document`` and ``created_on``.
    """
    target = collection_path or fresh_path(spark, "device_collection")
    rejects = rejects_path or f"{target}-rejects"
    collection, _ = docs.import_documents(spark, tables.device_export(spark, folder), target, rejects)
    return collection.select("id", "json_document", "created_on")


def export_device_collection(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Dump the device collection as JSON-lines text files; return the written lines."""
    target = path or fresh_path(spark, "device_export")
    return docs.export_documents(spark, tables.device_docs(spark, folder), target)


def machine_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Machines registered more than once, with their first and newest place and whether they moved."""
    return D.relocations(tables.device_docs(spark, folder))


def reconcile_device_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are missing from the device collection, extra in it or changed, against the exported dump."""
    accepted, _ = docs.parse_dump(tables.device_export(spark, folder))
    # Lines without an id of their own can't be matched.
    dump = J.with_parsed(accepted.select("id", "json_document")).filter(J.object_id(J.PARSED).isNotNull())
    return reconcile.differences(dump, tables.device_docs(spark, folder))
