"""Validation rules for typed position reports, and the sentinel values that transponders send for "unknown"."""

from __future__ import annotations

import string

from wakeline.functions.text import trim_to_null

# Each predicate is true when a row violates the rule, and is never null. Spark orders NaN above every number, so a
# NaN coordinate or course is out of range, while a NaN speed isn't negative.
RULE_VIOLATIONS = {
    "missing_required": "(mmsi IS NULL OR latitude IS NULL OR longitude IS NULL)",
    "bad_coordinates": "((abs(latitude) > 90 OR abs(longitude) > 180) IS TRUE)",
    "bad_speed": "((sog < 0) IS TRUE)",
    "bad_course": "((cog < 0 OR cog > 360) IS TRUE)",
}
IS_CLEAN = f"(NOT ({' OR '.join(RULE_VIOLATIONS.values())}))"

# A speed of 102.3 knots, a course of 360 and a heading of 511 all mean "not available".
KNOWN_SOG = "CASE WHEN sog < 102.3D THEN sog END"
KNOWN_COG = "CASE WHEN cog < 360 THEN cog END"
KNOWN_HEADING = "CASE WHEN heading >= 0 AND heading < 360 THEN heading END"

# MMSIs outside this range belong to base stations, beacons and misconfigured transponders.
IS_SHIP_ID = "(mmsi BETWEEN 200000000 AND 799999999)"

# AIS ship type codes by vessel group.
VESSEL_GROUPS = {
    "fishing": (30,),
    "tug": (31, 32, 52),
    "pleasure": (36, 37),
    "passenger": tuple(range(60, 70)),
    "cargo": tuple(range(70, 80)),
    "tanker": tuple(range(80, 90)),
}


def violation_counts() -> dict[str, str]:
    """Build aggregates that count violations per rule. A row is counted under every rule it violates."""
    return {
        name: f"count_if({predicate})" for name, predicate in RULE_VIOLATIONS.items()
    }


def violated_rule_names() -> str:
    """Return the comma-separated names of all rules that a row violates."""
    names = ", ".join(
        f"IF({predicate}, '{name}', NULL)"
        for name, predicate in RULE_VIOLATIONS.items()
    )
    return f"concat_ws(',', {names})"


def vessel_group(type_code: str) -> str:
    """Map a ship type code to its ``VESSEL_GROUPS`` key, ``other`` if unlisted, or ``unknown`` if null."""
    branches = " ".join(
        f"WHEN {type_code} IN ({', '.join(map(str, codes))}) THEN '{group}'"
        for group, codes in VESSEL_GROUPS.items()
    )
    return f"CASE WHEN {type_code} IS NULL THEN 'unknown' {branches} ELSE 'other' END"


def normalize_name(name: str) -> str:
    """Trim a vessel name and uppercase its ASCII letters. Return null if it is blank."""
    return f"translate({trim_to_null(name)}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
