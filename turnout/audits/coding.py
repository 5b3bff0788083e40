"""Audits of source values that closely resemble a value in the coding rules but do not match it.

The rules match on whole values, so a typo silently maps a patient to "other" or drops one of their
condition flags. These audits identify the values to correct or to add to the rules.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout import rules
from turnout.functions.encode import case_when, recode
from turnout.functions.text import fold
from turnout.operators.joins import lookup_join
from turnout.operators.skew import SkewedKey
from turnout.plans.conditions import chart_evidence, condition_for_code, event_evidence
from turnout.plans.identity import active_links
from turnout.plans.patients import study_patients
from turnout.sources import Source, Warehouse
from turnout.sources.scratch import materialize
from turnout.study import DEFAULT_STUDY, Study

# Feature name -> (source column, accepted spellings by code, default code).
CATEGORIES = {
    "ethnicity": ("pat_ethnicity", {1: rules.HISPANIC_ETHNICITIES}, 0),
    "race": ("pat_race", rules.RACE_CODES, rules.OTHER_CATEGORY),
    "language": ("pat_language", rules.LANGUAGE_CODES, rules.OTHER_CATEGORY),
    "gender": ("pat_sex", {1: rules.MALE_VALUES}, 0),
}

# Words at least this long match within a Levenshtein distance of 1; shorter ones match exactly.
_MIN_FUZZY_MATCH_LENGTH = 6

CHART_CODE_SET = "ICD9"


def demographic_spellings(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Profile ethnicity, race, language and sex spellings with their assigned and likely codes.

    Each row counts the study patients with one ``spelling`` of a ``feature``, ignoring case and
    trailing spaces; null is its own group. ``code`` is derived from that field alone. For an
    unrecognized spelling, ``likely_code`` is the code of an accepted spelling that has the same
    first word (allowing one typo in a long word) or consists only of that word's initial.
    """
    spelling_structs = (
        F.struct(F.lit(feature).alias("feature"), fold(column).alias("spelling"))
        for feature, (column, _, _) in CATEGORIES.items()
    )
    patients = study_patients(
        Warehouse(spark, source), study, F.array(*spelling_structs).alias("typed")
    )
    counts = (
        patients.select(F.inline_outer("typed")).groupBy("feature", "spelling").count()
    )

    codes, likely_codes = [], []
    for feature, (_, spellings, default_code) in CATEGORIES.items():
        is_feature = F.col("feature") == feature
        code = recode("spelling", spellings, default_code)
        codes.append(F.when(is_feature, code))
        likely_codes.append(
            F.when(
                is_feature & (code == default_code),
                fuzzy_match_code(F.col("spelling"), spellings),
            )
        )
    return counts.select(
        "feature",
        "spelling",
        F.col("count").alias("n_patients"),
        F.coalesce(*codes).alias("code"),
        F.coalesce(*likely_codes).alias("likely_code"),
    )


def fuzzy_match_code(
    normalized_text: Column, spellings: Mapping[int, Sequence[str]]
) -> Column:
    """Return the code of the first spelling that fuzzy-matches the lowercase text, or null."""

    def extract_first_word(text: Column) -> Column:
        return F.regexp_extract(text, r"\p{L}+", 0)

    def is_fuzzy_match(spelling: str) -> Column:
        input_word = extract_first_word(normalized_text)
        reference_word = extract_first_word(F.lit(spelling.lower()))
        if len(spelling) == 1:
            return input_word.startswith(reference_word)
        return F.levenshtein(input_word, reference_word) <= (
            F.length(reference_word) >= _MIN_FUZZY_MATCH_LENGTH
        ).cast("int")

    return case_when(
        (is_fuzzy_match(variant), code)
        for code, variants in spellings.items()
        for variant in variants
    )


def condition_code_near_misses(spark: SparkSession, source: Source) -> DataFrame:
    """Find codes that would map to a condition after a minor repair, and count affected patients.

    Each row pairs a ``code`` (uppercased, trailing spaces trimmed) from one ``origin`` (``chart``
    or ``events``) with a ``condition_name`` that it does not currently map to. ``repair`` is the
    first fix that produces a match, in the order ``spaces``, ``missing_dot``, ``extra_zeros``,
    ``several_codes`` and ``other_code_set``. Of the ``n_patients`` with the code, ``n_unflagged``
    have no valid code for that condition in either source on any date.
    """
    tables = Warehouse(spark, source)
    code_keys = ["origin", "code_set", "code"]
    chart_codes = tables["diagnoses"].select(
        F.col("patient_id").alias("pat_id"),
        F.lit(CHART_CODE_SET).alias("code_set"),
        normalize_code("icd9_code").alias("code"),
    )
    chart_near_misses = find_near_miss_codes(chart_codes.drop("pat_id").distinct())
    chart_matches = lookup_join(
        chart_codes.drop("code_set"), chart_near_misses, "code", "inner"
    )

    event_codes = normalize_event_codes(tables["event_codes"])
    events = tables["clinical_events"].select(
        F.col("personid").alias("person_id"), "eventcodeid"
    )
    person_matches = lookup_join(
        events, find_near_miss_codes(event_codes), "eventcodeid", "inner"
    ).drop("eventcodeid")
    links = tables["person_links"]
    event_matches = lookup_join(
        active_links(links),
        person_matches.distinct(),
        SkewedKey(links, "person_id"),
        "inner",
    )

    near_misses = chart_matches.withColumn("origin", F.lit("chart")).unionByName(
        event_matches.drop("person_id").withColumn("origin", F.lit("events"))
    )
    evidence = event_evidence(tables["clinical_events"], tables)
    all_evidence = evidence.unionByName(chart_evidence(tables["diagnoses"]))
    evidence_counts = all_evidence.groupBy("pat_id", "condition_name").count()
    return (
        near_misses.dropna(subset="pat_id")
        .drop("reading")
        .distinct()
        .join(evidence_counts, ["pat_id", "condition_name"], "left")
        .groupBy(*code_keys, "condition_name", "repair")
        .agg(
            F.count("*").alias("n_patients"),
            F.count_if(F.isnull("count")).alias("n_unflagged"),
        )
    )


def normalize_code(column: str) -> Column:
    """Uppercase a code or code set name and trim its trailing spaces."""
    return F.upper(F.rtrim(column))


def normalize_event_codes(event_codes: DataFrame) -> DataFrame:
    """Return each ``eventcodeid`` with its normalized ``code_set`` and ``code``."""
    code_set = normalize_code("codeset")
    code = normalize_code("codevalue")
    return event_codes.select(
        "eventcodeid", code_set.alias("code_set"), code.alias("code")
    )


def find_near_miss_codes(codes: DataFrame) -> DataFrame:
    """Return each additional ``condition_name`` a ``code_set`` and ``code`` match after a repair.

    ``repair`` is the first fix that matches the condition, and ``reading`` is the repaired code.
    """

    def match_within_code_set(code_column: str) -> Column:
        return case_when(
            (F.col("code_set") == name, condition_for_code(code_column, patterns))
            for name, patterns in rules.CODE_SETS.items()
        )

    stripped = F.regexp_replace("code", r"[ \t\r\n]", "")
    unpadded = F.regexp_replace(stripped, r"^0+([0-9]{3}\.)", "$1")
    repairs = {
        "spaces": F.array(stripped),
        "missing_dot": F.array(
            F.regexp_replace(stripped, r"^([0-9]{3})([0-9]+)\z", "$1.$2")
        ),
        "extra_zeros": F.array(F.regexp_replace(unpadded, r"(\.[0-9]+?)0+\z", "$1")),
        "several_codes": F.split("code", r"[,;/| \t\r\n]+"),
        "other_code_set": F.array(stripped),
    }
    repair_map = F.map_from_arrays(F.lit(list(repairs)), F.array(*repairs.values()))
    candidates = codes.select(
        "*", F.posexplode(repair_map).alias("rank", "repair", "readings")
    )
    any_set_condition = F.coalesce(
        *(
            condition_for_code("reading", patterns)
            for patterns in rules.CODE_SETS.values()
        )
    )
    repaired_condition = F.when(
        F.col("repair") == "other_code_set", any_set_condition
    ).otherwise(match_within_code_set("reading"))
    matches = (
        candidates.withColumn("reading", F.explode("readings"))
        .withColumn(
            "condition_name",
            F.nullif(repaired_condition, match_within_code_set("code")),
        )
        .dropna(subset="condition_name")
    )
    group_keys = [*codes.columns, "condition_name"]
    first_repair = F.min(F.struct("rank", "repair", "reading"))
    first_matches = matches.groupBy(*group_keys).agg(first_repair.alias("first"))
    return materialize(
        first_matches.select(*group_keys, "first.repair", "first.reading"),
        "near-misses",
    )
