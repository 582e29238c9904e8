"""Business rules: day thresholds, category mappings and the features available to each model."""

from dataclasses import dataclass

# Inclusive upper bounds, in days, for the three event flags. There is no lower bound.
EARLY_ENDORSEMENT_DAYS = 7
EARLY_CLAIM_DAYS = 14
LATE_CLAIM_DAYS = 14

EARLY_ENDORSEMENT = "has_endorsement_first_7"
EARLY_CLAIM = "has_claim_first_14"
LATE_CLAIM = "has_claim_last_14"
FLAGS = (EARLY_ENDORSEMENT, EARLY_CLAIM, LATE_CLAIM)
HISTORY_COUNTS = ("min_endorse_count", "max_endorse_count", "garaging_address_count")

# Transaction types that start a policy term.
OPENING_TYPES = ("new business", "renewal")

# Upper bound of each age band. Older ages fall into LAST_AGE_BAND.
AGE_BANDS = {
    "less_than_30": 30,
    "30_to_40": 40,
    "40_to_50": 50,
    "50_to_60": 60,
    "60_to_70": 70,
}
LAST_AGE_BAND = "greater_than_70"

# Garaging cities bucketed by business volume. Unlisted cities are low volume.
CITY_BUCKETS = {
    "miami": ("miami",),
    "medium_vol_city": (
        "hialeah",
        "homestead",
        "miami gardens",
        "hollywood",
        "opa locka",
        "pembroke pines",
        "miramar",
        "fort lauderdale",
        "coral springs",
    ),
}
OTHER_CITIES = "low_vol_city"

# Prior insurers that each get their own category.
NAMED_INSURERS = (
    "windhaven",
    "infinity",
    "united auto",
    "quillmere auto",
    "ocean harbor",
    "progressive",
)
OTHER_INSURERS = "other"

# Placeholder values that agents enter when the garaging address is missing.
PLACEHOLDER_ADDRESSES = ("", "unknown", "same as mailing")

# Prepared model columns by feature type. Numeric columns are used as is; categoricals are one-hot encoded.
NUMBER, CATEGORY = "number", "category"
MODEL_COLUMNS = {
    "transaction_type": CATEGORY,
    "policy_start_dow": CATEGORY,
    "policy_start_month": CATEGORY,
    "policy_coverages_desc": CATEGORY,
    "policy_coverages_count": NUMBER,
    "flag_transfer_discount": NUMBER,
    "rating_program": CATEGORY,
    "term": CATEGORY,
    "term_length": CATEGORY,
    "is_renewal": NUMBER,
    "prior_insurance_limits": CATEGORY,
    "was_reinstated": NUMBER,
    "flagged_for_non_renewal": NUMBER,
    "non_renewal_reason": CATEGORY,
    "payplan_description": CATEGORY,
    "payplan_autopay_required": NUMBER,
    "has_garaging_address_2": NUMBER,
    "has_endorsement_first_7": NUMBER,
    "autopay_enrolled": NUMBER,
    "agency_type": CATEGORY,
    "commission_type": CATEGORY,
    "signing_method": CATEGORY,
    "policy_drivers": NUMBER,
    "policy_drivers_excluded": NUMBER,
    "policy_drivers_unlicensed": NUMBER,
    "policy_drivers_minor": NUMBER,
    "flag_excluded_driver": NUMBER,
    "flag_unlicensed": NUMBER,
    "flag_minor": NUMBER,
    "driver_one_gender": CATEGORY,
    "driver_one_marital_status": CATEGORY,
    "policy_vehicles": NUMBER,
    "usage_index_min": NUMBER,
    "usage_index_max": NUMBER,
    "usage_index_avg": NUMBER,
    "territory_group": CATEGORY,
    "age_bucket": CATEGORY,
    "prior_insurance_group": CATEGORY,
    "agency_code_group": CATEGORY,
    "garaging_city_bucket": CATEGORY,
    "written_premium_amt": NUMBER,
    "min_endorse_count": NUMBER,
    "max_endorse_count": NUMBER,
    "garaging_address_count": NUMBER,
    "has_claim_first_14": NUMBER,
    "has_claim_last_14": NUMBER,
}

# Claim model features that are only known after the policy has started.
LOOKAHEAD_COLUMNS = (
    "min_endorse_count",
    "garaging_address_count",
    EARLY_ENDORSEMENT,
    "non_renewal_reason",
)

NUMERIC_COLUMNS = tuple(
    name for name, feature_type in MODEL_COLUMNS.items() if feature_type == NUMBER
)
SHARED_CATEGORICAL_COLUMNS = tuple(
    name for name in MODEL_COLUMNS if name not in NUMERIC_COLUMNS + LOOKAHEAD_COLUMNS
)
CATEGORICAL_COLUMNS = (*SHARED_CATEGORICAL_COLUMNS, "non_renewal_reason")


def exclude_names(names: tuple[str, ...], *excluded: str) -> tuple[str, ...]:
    """Return ``names`` without ``excluded``, preserving order."""
    return tuple(name for name in names if name not in excluded)


@dataclass(frozen=True)
class ModelSpec:
    """A model's name, label column and input feature columns."""

    name: str
    label: str
    inputs: tuple[str, ...]

    def excluding(self, *columns: str, name: str) -> "ModelSpec":
        """Return a renamed copy of this spec with ``columns`` removed from its inputs."""
        return ModelSpec(name, self.label, exclude_names(self.inputs, *columns))


CLAIM_MODEL = ModelSpec(
    "claim",
    EARLY_CLAIM,
    exclude_names(tuple(MODEL_COLUMNS), EARLY_CLAIM, LATE_CLAIM, "max_endorse_count"),
)
CLAIM_MODEL_AT_START = CLAIM_MODEL.excluding(
    *LOOKAHEAD_COLUMNS, name="claim_no_history"
)
ENDORSEMENT_MODEL = ModelSpec(
    "endorsement", EARLY_ENDORSEMENT, CLAIM_MODEL_AT_START.inputs
)
MODELS = (CLAIM_MODEL, ENDORSEMENT_MODEL)

# A prediction is positive when its probability exceeds this threshold.
DECISION_THRESHOLD = 0.5
