"""Identity resolution for patient registrations, based on the warehouse's identity links."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout import rules
from turnout.functions.numbers import zero_if_null
from turnout.functions.text import is_in
from turnout.operators.components import connected_components
from turnout.operators.joins import lookup_join
from turnout.operators.linked import with_linked_history
from turnout.operators.sequences import top_n_per_group
from turnout.operators.skew import SkewedKey
from turnout.plans.appointments import patient_appointments
from turnout.plans.tallies import sum_count_aggs, count_aggs
from turnout.sources import Source, Warehouse
from turnout.sources.scratch import materialize, release
from turnout.study import DEFAULT_STUDY, Study

# History is pre-aggregated for persons with more than _SMALL_PERSON patients, for up to
# _LONGEST_NAME such persons per patient. All other patients are read individually.
# Both limits affect performance only.
_SMALL_PERSON = 16
_LONGEST_NAME = 32


def active_links(person_links: DataFrame) -> DataFrame:
    """Return the distinct non-null (``pat_id``, ``person_id``) pairs of active links."""
    active = person_links.filter(is_in("active_ind", rules.YES_VALUES))
    return active.select("pat_id", "person_id").dropna().distinct()


def identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster registrations into the connected components of the active link graph.

    A cluster of two patients is usually a duplicate registration, and a large one a chain of bad
    merges. The cluster ID is its smallest ``pat_id``.
    """
    links = active_links(Warehouse(spark, source)["person_links"])
    persons = links.groupBy("person_id").agg(F.min("pat_id").alias("first_pat_id"))
    # Connect a person's patients to their smallest pat_id: one edge per link instead of all pairs.
    roots = connected_components(
        lookup_join(links, persons, "person_id"), "pat_id", "first_pat_id"
    )

    patients = (
        links.select("pat_id", F.lit(0).alias("first_of"))
        .union(persons.select("first_pat_id", F.lit(1)))
        .groupBy("pat_id")
        .agg(F.sum("first_of").alias("first_of"))
    )
    members = lookup_join(
        patients, roots.withColumnRenamed("node", "pat_id"), "pat_id"
    ).select("pat_id", F.coalesce("root", "pat_id").alias("cluster_id"), "first_of")
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("n_patients"), F.sum("first_of").alias("n_persons")
    )
    cluster_key = SkewedKey(roots.withColumnRenamed("root", "cluster_id"), "cluster_id")
    return lookup_join(members, cluster_sizes, cluster_key).select(
        "pat_id", "cluster_id", "n_patients", "n_persons"
    )


def person_level_history(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count prior appointments and no-shows across all registrations of the same person.

    Counts cover the patient and every patient sharing a ``person_id`` with them; links are not
    followed transitively. ``n_from_others`` counts prior appointments of those other registrations.
    """
    tables = Warehouse(spark, source)
    appointments = patient_appointments(tables["appointments"], study)
    patient_key = SkewedKey(appointments, "pat_id")
    patient_groups, group_members = circle_parts(active_links(tables["person_links"]))
    visits = appointments.select("appt_id", "pat_id", "appt_day", "appt_no_show")
    daily_counts = (
        lookup_join(
            visits, group_members.select("pat_id").distinct(), patient_key, "semi"
        )
        .distinct()
        .groupBy("pat_id", "appt_day")
        .agg(*count_aggs())
    )
    member_counts = materialize(daily_counts, "daily-visits").join(
        group_members, "pat_id"
    )
    history = with_linked_history(
        visits.withColumns({"own": F.lit(1), "own_no_show": F.col("appt_no_show")}),
        patient_key,
        "appt_day",
        links=patient_groups,
        series=member_counts.groupBy("owner", "appt_day").agg(*sum_count_aggs()),
        totals={"n_appointments": F.sum, "n_no_show": F.sum},
        own={"own": F.sum, "own_no_show": F.sum},
    )

    # Group totals include the patient. Patients with no shared person_id use their own history.
    n_prior = F.coalesce("n_appointments", zero_if_null("own"))
    return history.select(
        "appt_id",
        n_prior.alias("n_prior"),
        F.coalesce("n_no_show", zero_if_null("own_no_show")).alias("n_no_show"),
        (n_prior - zero_if_null("own")).alias("n_from_others"),
    )


def circle_parts(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each patient's directly linked registrations, their own included, into disjoint groups.

    Only patients with a shared ``person_id`` are covered. A patient's large persons are ranked by
    descending patient count, and each yields a group: its patients not linked to a higher-ranked
    person. The group is keyed by that prefix of the ranking, so patients with a common prefix
    reuse it and high-degree persons are never expanded into patient pairs. Each remaining linked
    patient forms a singleton group.

    Returns:
        Two materialized DataFrames of ``pat_id`` and the group key ``owner``: the groups linked
        to each patient, and the members of each group.
    """
    person_sizes = links.groupBy("person_id").count().filter(F.col("count") > 1)
    shared_links = materialize(
        lookup_join(links, person_sizes, "person_id", "inner"), "shared-links"
    )
    large_person_links = shared_links.filter(F.col("count") > _SMALL_PERSON)
    top_links = top_n_per_group(
        large_person_links, ["pat_id"], [F.desc("count"), "person_id"], _LONGEST_NAME
    )
    person_prefix = F.collect_list("person_id").over(
        Window.partitionBy("pat_id").orderBy("place")
    )
    top_links = materialize(
        top_links.withColumn("name", person_prefix), "large-persons"
    )

    def find_new_members(df: DataFrame, key: str) -> DataFrame:
        """Return each ``member`` of a key's persons who is not linked to a person in ``before``."""
        memberships = shared_links.select("person_id", F.col("pat_id").alias("member"))
        candidates = (
            df.select(key, "person_id", "before")
            .distinct()
            .join(memberships, "person_id")
        )
        already_covered = candidates.withColumn("person_id", F.explode("before")).join(
            memberships, memberships.columns
        )
        return candidates.select(key, "member").subtract(
            already_covered.select(key, "member")
        )

    group_key = F.concat_ws("/", F.lit("persons"), F.col("name").cast("array<string>"))
    groups = top_links.withColumns(
        {"owner": group_key, "before": F.slice("name", 1, F.col("place") - 1)}
    )
    covered_persons = top_links.groupBy("pat_id").agg(
        F.max_by("name", "place").alias("before")
    )
    remaining_links = lookup_join(
        shared_links.join(top_links, ["pat_id", "person_id"], "anti"),
        covered_persons,
        "pat_id",
    )
    singleton_groups = find_new_members(remaining_links, "pat_id").select(
        "pat_id", F.col("member").cast("string")
    )

    patient_groups = groups.select("pat_id", "owner").union(singleton_groups)
    singleton_members = shared_links.select(
        "pat_id", F.col("pat_id").cast("string").alias("owner")
    ).distinct()
    group_members = singleton_members.union(
        find_new_members(groups, "owner").select("member", "owner")
    )
    materialized = materialize(patient_groups, "circles"), materialize(
        group_members, "circle-parts"
    )
    release(shared_links, top_links)
    return materialized
