"""Patient-level views: identity clusters and emergency-visit episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.operators.graph import connected_components
from careflow.operators.sessionize import episodes


def mrn_identity_clusters(patient: DataFrame) -> DataFrame:
    """Patients linked, directly or through others, by a shared record number.

    The graph is bipartite (patients and record numbers), so a record number
    shared by many patients adds one edge per patient, not one per pair.
    """
    patients = patient.select("patient_id").distinct()
    edges = (
        patient.filter(F.col("mrn").isNotNull())
        .select(
            F.concat(F.lit("p:"), F.col("patient_id").cast("string")).alias("u"),
            F.concat(F.lit("m:"), F.col("mrn")).alias("v"),
        )
        .distinct()
    )
    comps = connected_components(edges).filter(F.col("node").startswith("p:"))
    member = comps.select(
        F.substring("node", 3, 1 << 20).cast("long").alias("patient_id"), "component"
    )
    labelled = patients.join(member, "patient_id", "left").withColumn(
        "component", F.coalesce("component", F.concat(F.lit("p:"), F.col("patient_id").cast("string")))
    )
    sizes = labelled.groupBy("component").agg(
        F.min("patient_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    )
    return labelled.join(sizes, "component").select("patient_id", "cluster_id", "cluster_size")


def ed_visit_episodes(index: DataFrame, gap_days: int = 7) -> DataFrame:
    """Each patient's index visits chained into episodes less than ``gap_days + 1`` days apart."""
    visits = (
        index.filter(F.col("visit_id").isNotNull())
        .select("patient_id", "visit_id", "start_date", "end_date")
        .distinct()
    )
    out = episodes(
        visits,
        key="patient_id",
        order=("start_date", "visit_id", "end_date"),
        start="start_date",
        end="end_date",
        gap_days=gap_days,
    )
    return out.select(
        "patient_id", "visit_id", "start_date", "end_date", "episode_no", "episode_start",
        "episode_visits",
    )
