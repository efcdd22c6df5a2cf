"""Study parameters as frozen dataclasses.

Defaults describe the election-period study the library was built for;
every operator takes these objects (or plain arguments) so another study
only changes the values, not the code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Activity levels of the account population: high, medium and low activity.
LEVELS = ("ha", "ma", "la")
# Groupings that have rows of their own in the overlapping aggregates.
KNOWN_GROUPINGS = ("A", "B", "D", "F", "nfns")
# Groupings of the fifteen exclusive series; "suspended" is derived.
SERIES_GROUPINGS = ("A", "D", "F", "nfns", "suspended")
TREATED_GROUPING = "suspended"
# The ten measures carried by every aggregate row.
MEASURES = (
    "n",
    "nusers",
    "fake_merged",
    "not_fake",
    "fake_merged_initiation",
    "fake_merged_rt",
    "not_fake_conservative",
    "not_fake_liberal",
    "not_fake_shopping",
    "not_fake_sports",
)
# Measures kept on the balanced panel.
PANEL_MEASURES = ("n", "nusers", "fake_merged", "not_fake")


def series_names() -> list[str]:
    """The fifteen exclusive series, grouping-major."""
    return [f"{g}_{lv}" for g in SERIES_GROUPINGS for lv in LEVELS]


@dataclass(frozen=True)
class Window:
    """Inclusive date range."""

    start: dt.date
    end: dt.date


@dataclass(frozen=True)
class StudyDates:
    """Calendar of the study."""

    # Raw feeds are scanned on this load-day window and their metrics
    # filled on the same calendar.
    feed_start: dt.date = dt.date(2019, 11, 30)
    feed_end: dt.date = dt.date(2021, 5, 15)
    # The panel calendar.
    panel_start: dt.date = dt.date(2019, 11, 30)
    panel_end: dt.date = dt.date(2021, 5, 6)
    # Last pretreatment day; also the default fit end.
    fit_end: dt.date = dt.date(2021, 1, 5)
    rollout_start: dt.date = dt.date(2021, 1, 6)
    # First day on which the treated group is gone for good.
    treated_start: dt.date = dt.date(2021, 1, 12)
    # Start of the base window used to index series to their mean.
    index_base_start: dt.date = dt.date(2020, 3, 1)


@dataclass(frozen=True)
class DocumentRules:
    """Keyword lists that tag news documents.

    Person and organisation lists are matched as plain substrings of the
    lower-cased lists; theme lists are whole ``;``-bounded tokens of the
    upper-cased theme list.
    """

    include_translated: bool = False
    election_theme: str = "ELECTION"
    # Candidates and their alternative spellings.
    actors: dict = field(
        default_factory=lambda: {
            "candidate_a": ("harlan brooke", "harlan j. brooke"),
            "candidate_b": ("vera lindqvist", "vera m. lindqvist"),
        }
    )
    # Parties and their national committees.
    parties: dict = field(
        default_factory=lambda: {
            "red_party": ("red party", "red national committee"),
            "blue_party": ("blue party", "blue national committee"),
        }
    )
    # Institutions that put a document in a US political context.
    institutions: tuple = (
        "red party",
        "blue party",
        "red national committee",
        "blue national committee",
        "supreme court",
        "department of justice",
        "federal ballot commission",
        "board of elections",
        "electoral college",
    )
    # Theme tokens per topic rule (GDELT theme codes).
    administration_themes: tuple = ("GENERAL_GOVERNMENT", "LEGISLATION", "WB_831_GOVERNANCE", "DELAY")
    litigation_themes: tuple = ("WB_840_JUSTICE", "WB_1014_CRIMINAL_JUSTICE", "TRIAL", "EPU_POLICY_LAW")
    integrity_themes: tuple = (
        "WB_832_ANTI_CORRUPTION",
        "WB_2024_ANTI_CORRUPTION_AUTHORITIES",
        "SOC_GENERALCRIME",
        "SECURITY_SERVICES",
        "ARREST",
    )
    conflict_themes: tuple = (
        "PROTEST",
        "ARMEDCONFLICT",
        "WB_2432_FRAGILITY_CONFLICT_AND_VIOLENCE",
        "WB_2433_CONFLICT_AND_VIOLENCE",
        "KILL",
        "MANMADE_DISASTER_IMPLIED",
    )
    media_themes: tuple = (
        "MEDIA_SOCIAL",
        "MEDIA_MSM",
        "WB_133_INFORMATION_AND_COMMUNICATION_TECHNOLOGIES",
        "WB_694_BROADCAST_AND_MEDIA",
        "WB_678_DIGITAL_GOVERNMENT",
    )
    # Organisation lists per topic rule.
    election_bodies: tuple = (
        "federal ballot commission",
        "board of elections",
        "secretary of state",
        "electoral college",
        "state legislature",
    )
    courts: tuple = ("supreme court", "court of appeals", "district court", "department of justice")
    voting_vendors: tuple = ("crestline voting systems", "ballotrix")
    platforms: tuple = ("chirper", "facefolio", "vidtube")
    extremist_groups: tuple = ("liberty sentinels", "iron wardens")


@dataclass(frozen=True)
class EventRules:
    """Coded-event filters and category definitions."""

    country: str = "US"
    # CAMEO root codes of the nine tracked categories.
    categories: dict = field(
        default_factory=lambda: {
            "appeal": "02",
            "investigation": "09",
            "demand": "10",
            "threat": "13",
            "protest": "14",
            "coercion": "17",
            "assault": "18",
            "fighting": "19",
            "mass_violence": "20",
        }
    )
    # Overlapping families of root codes.
    families: dict = field(
        default_factory=lambda: {
            "contentious": ("13", "14", "17", "18", "19", "20"),
            "violence": ("18", "19", "20"),
        }
    )


@dataclass(frozen=True)
class ForecastSettings:
    """Constants of the direct multi-horizon forecaster."""

    max_horizon: int = 120
    anchor_stride: int = 10
    damping: float = 0.97
    rate_prior_weight: float = 25.0
    bridge_days: int = 28
    bridge_decay: float = 0.9
    shrink_days: float = 15.0
    block_length: int = 14
    draws: int = 1000
    trees: int = 100
    seed: int = 42
