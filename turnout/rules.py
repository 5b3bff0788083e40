"""Business rules for the features: indicator values, band boundaries, codes and patterns.

Models trained on earlier feature tables depend on these exact values, including their quirks.
A band is ``(lower, upper, code)``. Both bounds are inclusive and ``None`` means unbounded.
Patterns use ``LIKE`` syntax and are case-insensitive; whitespace is significant.
"""

# Indicator values. Any other value, including null, is treated as false.
NOT_DELETED_VALUES = ("N",)
YES_VALUES = ("Y",)
KEPT_VALUES = ("Y", "1")
EXPECTED_INDICATOR_VALUES = ("Y", "N", "1", "0")

# Hour of the appointment.
TIME_OF_DAY_BANDS = (
    (0, 11, "Morning"),
    (12, 13, "Noon"),
    (14, 18, "Late noon"),
    (19, 23, "Evening"),
)

# Month of the appointment. The last label is published with its leading space.
SEASON_BANDS = ((1, 3, "Winter"), (4, 6, "Spring"), (7, 9, "Summer"), (10, 12, " fall"))

# Calendar days since the booking, or since the previous appointment.
DAY_GAP_BANDS = ((0, 0, 0), (1, 1, 1), (2, 14, 2), (15, None, 3))

# Number of appointments in the past year.
YEARLY_VISIT_BANDS = ((0, 0, 0), (1, 1, 1), (2, None, 2))

# Share of prior appointments with a given outcome. A zero rate with enough history maps to
# NEVER_RATE; any other rate outside the bands, including between them, maps to OTHER_RATE.
RATE_BANDS = ((0.001, 0.2, 2), (0.2001, 0.6, 3))
NEVER_RATE = 1
OTHER_RATE = 4

# Miles from home to the clinic. Distances between 6 and 7 miles map to UNKNOWN_DISTANCE.
DISTANCE_BANDS = ((None, 6, 1), (7, 90, 2), (90, None, 3))
UNKNOWN_DISTANCE = 0

# Appointment year minus birth year. Unknown ages share a code with the oldest age group.
AGE_BANDS = ((None, 17, 1), (18, 24, 2), (25, 44, 3), (45, 64, 4))
OTHER_AGE = 5

# Annual income in whole currency units, and household size.
INCOME_BANDS = ((1, 20_000, 1), (20_001, 60_000, 2), (60_001, None, 3))
FAMILY_SIZE_BANDS = ((1, 1, 1), (2, None, 2))

# Spellings of the demographic categories in patient registrations.
HISPANIC_ETHNICITIES = ("Hispanic or Latino", "Hispanic/Latino")
HISPANIC_RACES = ("Hispanic or Latino",)
RACE_CODES = {
    1: ("Black or African American", "Black/African American"),
    2: ("White",),
    3: ("Asian",),
}
LANGUAGE_CODES = {
    1: ("English",),
    2: ("Chinese",),
    3: ("Spanish", "Spanish; Castilian"),
}
OTHER_CATEGORY = 4
MALE_VALUES = ("M",)

# Payer types that count as insurance.
INSURANCE_CODES = {1: ("Commercial",), 2: ("Medicaid",), 3: ("Medicare",)}
UNINSURED = 0

# Diagnosis (ICD-9) and procedure (CPT) codes per condition. No code belongs to two conditions.
ICD9_CONDITIONS = {
    "depression": ("296%", "311%"),
    "preg": ("V22%", "650%"),
    "anxiety": ("300%",),
    "tobacco": ("305.1",),
    "stroke": ("434.91",),
    "drug_dep": ("304%",),
    "pain": ("308%",),
    "diabetes": ("250%",),
}
CPT_CONDITIONS = {"preg": ("59400", "59510")}
CODE_SETS = {"ICD9": ICD9_CONDITIONS, "CPT": CPT_CONDITIONS}

# Published conditions that never expire, and the lookback period for a recent pregnancy.
LASTING_CONDITIONS = ("depression", "anxiety", "stroke", "pain", "diabetes")
RECENT_PREGNANCY_MONTHS = 24

# Visit types, matched against the appointment reason with commas removed.
REASON_PATTERNS = {
    "appt_reason_dental": ("D %", "D-%", "Den%", "%Dental%"),
    "appt_reason_bh": ("BH-", "BH "),
    "appt_reason_off_visit": ("%Office Visit%", "%Off Visit%", "% OV %"),
    "appt_reason_est_pat": ("%Established Patient%",),
    "appt_reason_est_clin": ("%Established Clinic%",),
    "appt_reason_new_pat": ("%new patient%",),
    "appt_reason_wc": ("%Well Child%", "%WC%"),
    "appt_reason_rout": ("%rout%",),
}

# Specialties, matched against the raw free text. The cleaned specialty uses the same patterns,
# except that family practice must match the entire value.
TYPED_SPECIALTY_PATTERNS = {
    "prov_fam_prac": ("%Family Practice%",),
    "prov_dent": ("%dent%",),
    "prov_phys_asst": ("%Phys%Assis%",),
    "prov_pcp": ("%PCP%",),
    "prov_mental": ("%mental%",),
    "prov_obgy": ("%Gynecology%", "%OBGYN%"),
    "prov_intrnl_med": ("%Internal Medicine%",),
    "prov_gen_prac": ("%General Practice%",),
}
CLEANED_SPECIALTY_PATTERNS = TYPED_SPECIALTY_PATTERNS | {
    "prov_fam_prac": ("Family Practice",)
}
