"""Shopper attribute standardization: phones, age bands and coded fields."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display labels of the education codes.
EDUCATION_LABELS = {
    "bachelors_degree": "Bachelor's Degree",
    "graduate_or_professional_degree": "Graduate or Professional Degree",
    "high_school_graduate": "High School Graduate",
    "less_than_high_school_diploma": "Less than High School Diploma",
    "some_college_or_associates_degree": "Some College or Associate's Degree",
}

# Display labels of the occupation codes.
OCCUPATION_LABELS = {
    "management_business_science_arts": "Management, Business, Science, and Arts",
    "natural_resources_construction_maintenance": "Natural Resources, Construction, and Maintenance",
    "production_transportation_material_moving": "Production, Transportation, and Material Moving",
    "sales_and_office_occupations": "Sales and Office Occupations",
    "service_occupations": "Service Occupations",
}

# Display labels of the industry codes.
INDUSTRY_LABELS = {
    "agriculture_forestry_fishing_mining": "Agriculture, Forestry, Fishing, Mining",
    "arts_entertainment_recreation_accommodation_food_services": "Arts, Entertainment, Recreation, Accommodation, Food Services",
    "construction": "Construction",
    "educational_services_health_care_social_assistance": "Educational Services, Health Care, Social Assistance",
    "finance_insurance_real_estate": "Finance, Insurance, Real Estate",
    "information": "Information",
    "manufacturing": "Manufacturing",
    "other_services": "Other Services",
    "professional_scientific_management": "Professional, Scientific, Management",
    "public_administration": "Public Administration",
    "retail_trade": "Retail Trade",
    "transportation_warehousing_utilities": "Transportation, Warehousing, Utilities",
    "wholesale_trade": "Wholesale Trade",
}

# Gender codes and their one-letter forms.
GENDER_CODES = {"female": "F", "male": "M"}

# Employment codes and their flags.
EMPLOYMENT_FLAGS = {"unemployed": 0, "employed": 1}

# Order status recoding: finished orders count as delivered, pending ones as in transit.
ORDER_STATUS_RECODE = {"Completed": "Delivered", "Pending": "In Transit"}

_EXTENSION = r"^(.*?)\s*(?:ext\.?|x)\s*(\d+)\s*$"
_TEN_DIGITS = r"^(?:\+?1)?(\d{3})(\d{3})(\d{4})$"


def recode(c: Column | str, mapping: Mapping, keep_unknown: bool = False) -> Column:
    """Exact, case-sensitive code -> label lookup as one CASE expression.

    Unknown codes become null, or stay as they are with ``keep_unknown``.
    """
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for code, label in mapping.items():
        expr = (F.when(c == F.lit(code), F.lit(label)) if expr is None
                else expr.when(c == F.lit(code), F.lit(label)))
    return expr.otherwise(c if keep_unknown else F.lit(None))


def standardize_phone(c: Column | str) -> Column:
    """Rewrite a North American phone number as ``+1 AAA-EEE-LLLL[ ext. N]``.

    A leading ``001`` becomes ``+1``.  Separators (white space, ``.``, ``-``,
    parentheses) and an optional leading ``+1`` or ``1`` are dropped; if ten
    digits remain the number is formatted, keeping an extension written as
    ``x``, ``ext`` or ``ext.`` plus digits.  Anything else is returned as it
    stood after the ``001`` rewrite.  The result is a fixed point.
    """
    c = F.col(c) if isinstance(c, str) else c
    rewritten = F.regexp_replace(c, r"^001", "+1")
    has_ext = rewritten.rlike(_EXTENSION)
    body = F.when(has_ext, F.regexp_extract(rewritten, _EXTENSION, 1)).otherwise(rewritten)
    ext = F.regexp_extract(rewritten, _EXTENSION, 2)
    digits = F.regexp_replace(body, r"[\s.()\-]", "")
    formatted = F.concat(
        F.lit("+1 "),
        F.regexp_extract(digits, _TEN_DIGITS, 1), F.lit("-"),
        F.regexp_extract(digits, _TEN_DIGITS, 2), F.lit("-"),
        F.regexp_extract(digits, _TEN_DIGITS, 3),
        F.when(has_ext, F.concat(F.lit(" ext. "), ext)).otherwise(F.lit("")),
    )
    return F.when(digits.rlike(_TEN_DIGITS), formatted).otherwise(rewritten)


def age_band(c: Column | str) -> Column:
    """``'75 years and over'`` -> ``'75+'``, ``'18 to 24 years'`` -> ``'18-24'``.

    Words are split on single spaces; without ``over`` and with fewer than
    three words the result is null.
    """
    c = F.col(c) if isinstance(c, str) else c
    words = F.split(c, " ", -1)
    return (
        F.when(c.contains("over"), F.concat(F.get(words, 0), F.lit("+")))
        .when(F.size(words) >= 3, F.concat(F.get(words, 0), F.lit("-"), F.get(words, 2)))
    )


def gender_code(c: Column | str) -> Column:
    return recode(c, GENDER_CODES)


def employment_flag(c: Column | str) -> Column:
    return recode(c, EMPLOYMENT_FLAGS).cast("int")


def order_status(c: Column | str) -> Column:
    """Recode order status; statuses other than Completed and Pending are kept."""
    return recode(c, ORDER_STATUS_RECODE, keep_unknown=True)


def location_key(city: Column | str = "City", state: Column | str = "State",
                 country: Column | str = "Country") -> Column:
    """``City, State, Country``; null when any part is null, nothing trimmed."""
    return F.concat(F.col(city) if isinstance(city, str) else city, F.lit(", "),
                    F.col(state) if isinstance(state, str) else state, F.lit(", "),
                    F.col(country) if isinstance(country, str) else country)
