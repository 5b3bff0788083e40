"""Feature table schema: columns in published order and their allowed values."""

from turnout import rules
from turnout.plans.appointments import LABELS
from turnout.plans.attendance import LAST_LABELS
from turnout.plans.conditions import PUBLISHED_CONDITIONS
from turnout.plans.providers import SPECIALTIES

KEYS = ("pat_id", "appt_id", "appt_provider_id", "appt_reason", "appt_date")

_FLAG_LEVELS = (0, 1)

FEATURE_LEVELS = {
    "appt_dist": (0, 1, 2, 3),
    "time_of_day": tuple(label for _, _, label in rules.TIME_OF_DAY_BANDS),
    "season": tuple(label for _, _, label in rules.SEASON_BANDS),
    **{f"weekday_{number}": _FLAG_LEVELS for number in range(1, 6)},
    "weekend": _FLAG_LEVELS,
    "days_made_in_advance": (0, 1, 2, 3, None),
    "days_last_appointment": (1, 2, 3, None),
    "appt_within_year": (0, 1, 2),
    **dict.fromkeys(LAST_LABELS, _FLAG_LEVELS),
    **dict.fromkeys(
        ("kept_perc", "resch_perc", "can_perc", "no_show_perc"), (1, 2, 3, 4)
    ),
    "first_appt_w_prov": _FLAG_LEVELS,
    "appt_w_resp_prov": _FLAG_LEVELS,
    "pat_age": (1, 2, 3, 4, 5),
    "income": (1, 2, 3, None),
    "pat_family_size": (1, 2, None),
    "ethnicity": _FLAG_LEVELS,
    "race": (1, 2, 3, 4),
    "language": (1, 2, 3, 4),
    "gender": _FLAG_LEVELS,
    **dict.fromkeys(PUBLISHED_CONDITIONS, _FLAG_LEVELS),
    **dict.fromkeys(rules.REASON_PATTERNS, _FLAG_LEVELS),
    "appt_prov_usual_loc": _FLAG_LEVELS,
    **dict.fromkeys(SPECIALTIES, (0, 1, None)),
    "insurance": (0, 1, 2, 3),
}

FEATURES = tuple(FEATURE_LEVELS)
COLUMNS = (*LABELS, *FEATURES)


def _feature_range(first: str, last: str) -> tuple[str, ...]:
    return FEATURES[FEATURES.index(first) : FEATURES.index(last) + 1]


# Features grouped by category.
FEATURE_GROUPS = {
    "distance": ("appt_dist",),
    "calendar": _feature_range("time_of_day", "weekend"),
    "lead_time": ("days_made_in_advance",),
    "history": _feature_range("days_last_appointment", "first_appt_w_prov"),
    "demographics": _feature_range("pat_age", "gender"),
    "conditions": tuple(PUBLISHED_CONDITIONS),
    "reason": tuple(rules.REASON_PATTERNS),
    "provider": ("appt_w_resp_prov", "appt_prov_usual_loc", *SPECIALTIES),
    "insurance": ("insurance",),
}
