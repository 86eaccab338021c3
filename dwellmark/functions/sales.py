"""Row-level sale features: date, location, building age and brand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellmark.functions.columns import flag
from dwellmark.functions.dates import compose_date, month_of, year_of
from dwellmark.functions.text import contains_any, matches, text_length, word

# The three most expensive districts, and the districts on the south bank of the river.
TOP3_DISTRICTS = ("강남구", "서초구", "송파구")
SOUTHERN_DISTRICTS = (
    "강서구",
    "영등포구",
    "동작구",
    "서초구",
    "강남구",
    "송파구",
    "강동구",
)

# High-end brands (matched against the complex name) and major builders.
HIGH_END_BRANDS = (
    "디에이치",
    "아크로",
    "써밋",
    "트리마제",
    "르엘",
    "푸르지오써밋",
    "위브더제니스",
)
PREMIUM_BUILDERS = (
    "삼성",
    "현대",
    "대우",
    "대림",
    "GS",
    "지에스",
    "포스코",
    "롯데",
    "SK",
    "에스케이",
    "한화",
)

# Category labels: high-end, premium, other, missing value and citywide total.
HIGH_END_TIER = "하이엔드"
PREMIUM_TIER = "프리미엄"
OTHER_TIER = "기타"
MISSING_LABEL = "NULL"
CITY_TOTAL_LABEL = "ALL"


def district() -> Column:
    """Extract the district from ``region``, which is formatted as "city district neighbourhood"."""
    return word("region", 1)


def neighbourhood() -> Column:
    """Extract the neighbourhood from ``region``, which is formatted as "city district neighbourhood"."""
    return word("region", 2)


def district_label() -> Column:
    """Return the district or ``MISSING_LABEL``, so reports group sales with no district separately."""
    return F.coalesce(district(), F.lit(MISSING_LABEL))


def explode_district_and_total() -> Column:
    """Explode each sale into one row for its district label and one for ``ALL``, for reports with a total row."""
    return F.explode(F.array(district_label(), F.lit(CITY_TOTAL_LABEL)))


def is_top3_district() -> Column:
    """Return 1 for the three most expensive districts. The substring check runs first to avoid parsing most regions."""
    return flag(
        contains_any("region", TOP3_DISTRICTS) & district().isin(*TOP3_DISTRICTS)
    )


def contract_date(strict: bool = False) -> Column:
    """Build the contract date. Invalid dates return null, or fail the job if ``strict``."""
    return compose_date("contract_ym", "contract_day", strict)


def building_age() -> Column:
    """Compute the building age in years at contract time; 0 if sold before completion and null if unknown."""
    age_years = year_of("contract_ym") - F.col("built_year")
    return F.when(age_years < 0, 0).otherwise(age_years)


def has_homepage() -> Column:
    """Return 1 if ``homepage`` looks like a URL rather than an email address, a number or free text."""
    return flag(
        (F.length("homepage") > 4)
        & matches("homepage", "[A-Za-z]")
        & ~F.contains("homepage", F.lit("@"))
    )


def brand_tier() -> Column:
    """Classify the brand tier, in priority order: high-end by complex name, premium by builder, or other."""
    return (
        F.when(contains_any("name", HIGH_END_BRANDS), HIGH_END_TIER)
        .when(contains_any("builder", PREMIUM_BUILDERS), PREMIUM_TIER)
        .otherwise(OTHER_TIER)
    )


def row_features(strict: bool = False) -> dict[str, Column]:
    """Return the date, location, age and indicator features, keyed by column name."""
    return {
        "contract_date": contract_date(strict),
        "contract_year": year_of("contract_ym"),
        "contract_month": month_of("contract_ym"),
        "district": district(),
        "neighbourhood": neighbourhood(),
        "is_top3_district": is_top3_district(),
        "has_homepage": has_homepage(),
        "permit": flag(F.col("permit") == "Y"),
        "age": building_age(),
        "name_length": text_length("name"),
        "complex_type": F.coalesce("complex_type", F.lit(OTHER_TIER)),
    }
